"""File-stream sources.

New input lands as Parquet files in a folder; each run of a job reads the
files not yet recorded in its checkpoint and stops (``availableNow``), so a
job can be run on a schedule like a batch job and still never handles a file
twice. ``max_files`` bounds a micro-batch, which bounds the work
that a stop repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``path``.

    ``path`` is a folder that receives files, or a single Parquet file, which
    is streamed from its parent folder with a file-name filter. Without an
    explicit schema the current files' schema is used.
    """
    path = path.rstrip("/")
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent or "/")
