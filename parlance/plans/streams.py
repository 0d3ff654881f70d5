"""Streaming jobs run over a table folder until caught up.

Each job keeps its tables and stream checkpoint in the session's output and
checkpoint folders, tagged with the input root. Running a job again reads
only files added since; over an unchanged input it reads nothing and the
tables stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parlance.plans.downloads import RETRY_OUTCOME_SQL
from parlance.plans.transcripts import RESULTS_UPSERT_SQL
from parlance.session import output_dir, stream_checkpoint
from parlance.streaming import ingest


def _caught_up(spark: SparkSession, root: str, source: str, name: str, job) -> DataFrame:
    table = job(output_dir(spark, name, root), stream_checkpoint(spark, name, root))
    table.run(spark, f"{root.rstrip('/')}/{source}.parquet")
    return table.current(spark)


def listing_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    return _caught_up(spark, root, "listing_pages", "listing_pages_stream", ingest.listing_ingest)


def results_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    return _caught_up(spark, root, "asr_outputs", "results_stream", ingest.results_ingest)


def fetch_ledger_stream(spark: SparkSession, root: str) -> DataFrame:
    return _caught_up(spark, root, "fetch_log", "fetch_attempts_stream", ingest.fetch_ledger)


# --- reference SQL (DuckDB) ---------------------------------------------------
# Once caught up, a stream's table equals its batch form.

RESULTS_INGEST_STREAM_SQL = RESULTS_UPSERT_SQL
FETCH_LEDGER_STREAM_SQL = RETRY_OUTCOME_SQL
