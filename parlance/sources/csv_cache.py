"""Tables kept as CSV files with a header: cached episodes, saved results.

Written quoted and escaped so commas, quotes, line breaks and surrounding
blanks survive; read back with an explicit all-string schema, never inferred,
so ids stay strings whatever they look like.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from parlance.sources.listings import EPISODE_COLUMNS

EPISODE_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in EPISODE_COLUMNS])
_CSV = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}


def write_episodes_csv(episodes: DataFrame, folder: str) -> None:
    (
        episodes.select(*EPISODE_COLUMNS)
        .write.mode("overwrite")
        .options(**_CSV, ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
        .csv(folder)
    )


def read_episodes_csv(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.schema(EPISODE_CSV_SCHEMA)
        .options(**_CSV, multiLine="true", mode="FAILFAST")
        .options(ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
        .csv(folder)
    )


def is_saved(spark: SparkSession, path: str) -> bool:
    """Is there a finished file here? A folder counts once its write ended, so
    one that a stopped run left behind does not; one without rows does."""
    jvm = spark.sparkContext._jvm
    fs_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.isFile(fs_path) or fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS"))


# Results files keep text exactly, outer blanks and empty texts included.
RESULT_FILE = {
    "header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


# Stands for null in saved results, where an empty text is a result. Clean text
# and languages never hold a tag.
NO_VALUE = "<|null|>"


class SavedResults:
    """Results of a recogniser in one folder of CSV files, to which every run
    adds those it made. Each row stands for itself, so a run that stops while
    it writes leaves whole results or none."""

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self.spark, self.folder, self.schema = spark, folder, schema
        self._write(spark.createDataFrame([], schema), "ignore")

    def _write(self, rows: DataFrame, mode: str) -> None:
        rows.write.mode(mode).options(**RESULT_FILE, nullValue=NO_VALUE).csv(self.folder)

    def add(self, rows: DataFrame) -> None:
        self._write(rows, "append")

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).options(**RESULT_FILE, nullValue=NO_VALUE, multiLine="true", mode="FAILFAST").csv(self.folder)
