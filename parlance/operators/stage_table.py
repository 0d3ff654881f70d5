"""Output of a stage that is filled over several runs, a few items at a time.

``rows`` holds what the stage made, ``finished`` the items (recordings) that it
is done with. Both are Parquet tables that runs only append to, and an item is
appended to ``finished`` after all of its rows are written. Rows carry the
number of their run, so those that a stopped run left behind belong to no
finished item and are never read; the next run makes them again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from parlance.operators.signal import join_recordings


class StageTable:
    """Rows of one stage by ``audio_id``; ``part`` is the column that numbers
    the rows of one recording."""

    def __init__(self, spark: SparkSession, path: str, columns: str, part: str = "seg_no") -> None:
        self.spark, self.path, self.part = spark, path.rstrip("/"), part
        self.tables = {"rows": f"{columns}, run string", "finished": "audio_id long, run string"}
        for name, schema in self.tables.items():
            spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{self.path}/{name}")

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.tables[name]).parquet(f"{self.path}/{name}")

    def finished(self) -> DataFrame:
        """``audio_id`` and run of every finished recording, each once."""
        return self._table("finished").groupBy("audio_id").agg(F.min("run").alias("run"))

    def unfinished(self, recordings: DataFrame) -> DataFrame:
        """Ids of the recordings that this stage has yet to do."""
        return recordings.select("audio_id").distinct().join(self.finished(), "audio_id", "left_anti")

    def read(self, recordings: DataFrame | None = None) -> DataFrame:
        """Rows of all finished recordings, or of those among ``recordings``."""
        wanted = self.finished()
        if recordings is not None:
            wanted = wanted.join(recordings.select("audio_id"), "audio_id", "left_semi")
        rows = self._table("rows")
        kept = join_recordings(rows, wanted.withColumnRenamed("run", "last_run"), part=self.part)
        return kept.where("run = last_run").select(*[c for c in rows.columns if c != "run"])

    def add(self, rows: DataFrame, recordings: DataFrame, **counts: Column) -> dict[str, int]:
        """Write the rows of these recordings, then finish them.

        Returns ``counts``, aggregates taken over the rows while they are
        written, and ``recordings``, the number of finished ones.
        """
        run = F.lit(uuid.uuid4().hex).alias("run")
        seen, done = Observation(), Observation()
        columns = [c for c in self._table("rows").columns if c != "run"]
        rows.observe(seen, F.count(F.lit(1)).alias("rows"), *[c.alias(name) for name, c in counts.items()]).select(*columns, run).write.mode("append").option("compression", "zstd").parquet(f"{self.path}/rows")
        recordings.select("audio_id").distinct().observe(done, F.count(F.lit(1)).alias("recordings")).select("audio_id", run).write.mode("append").parquet(f"{self.path}/finished")
        return {name: value or 0 for name, value in (seen.get | done.get).items()}
