"""Inventory of stored files, read from the folders themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The part of a file's address before its path: scheme and host.
STORE = "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def scan_files(spark: SparkSession, root: str, folder: str = "", *, suffix: str = "", recursive: bool = True) -> DataFrame:
    """``path``, ``length`` and ``modified_at`` of the files below ``folder``.

    Paths are relative to ``root`` and case counts in ``suffix``. Without
    ``recursive`` only files directly in the folder are listed. The contents of
    the files are never read. Empty files and names that begin with ``_`` or
    ``.`` are left out, as for any table.
    """
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    base = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(base).toUri().getPath().rstrip("/")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if suffix:
        reader = reader.option("pathGlobFilter", f"*{suffix}")
    files = reader.load(f"{root.rstrip('/')}/{folder}".rstrip("/"))
    path = F.regexp_replace("path", STORE, "")
    return files.select(F.substr(path, F.lit(len(base) + 2)).alias("path"), "length", F.col("modificationTime").alias("modified_at"))
