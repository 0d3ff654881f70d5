"""Tables that take in new files with Structured Streaming.

The stream appends rows to a Parquet table through Spark's own file sink,
whose log makes every input row arrive exactly once, stops and restarts
included. Nothing is updated in place: which row of a key counts is worked out
when the table is read, by the rule of the batch job, so neither the order of
arrival nor the split into micro-batches matters.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from parlance.operators.crawl import latest_episodes
from parlance.operators.downloads import retry_outcome
from parlance.operators.transcripts import results_upsert
from parlance.sources.listings import EPISODE_COLUMNS, episodes_of, parse_pages, unreadable_pages
from parlance.streaming.source import stream_parquet


@dataclass
class Ingest:
    """A table at ``path`` with the given ``columns``, fed by a stream whose
    progress lies in ``checkpoint``. ``prepare`` turns input rows into rows of
    the table, ``reduce`` all of its rows into the current ones."""

    path: str
    checkpoint: str
    columns: str
    prepare: Callable[[DataFrame], DataFrame]
    reduce: Callable[[DataFrame], DataFrame]

    def run(self, spark: SparkSession, source: str, max_files: int | None = None) -> None:
        """Take in every file under ``source`` not yet seen, then stop. At most
        ``max_files`` go into one micro-batch."""
        rows = self.prepare(stream_parquet(spark, source, max_files=max_files))
        writer = rows.writeStream.format("parquet").option("checkpointLocation", self.checkpoint)
        writer.trigger(availableNow=True).start(self.path).awaitTermination()

    def rows(self, spark: SparkSession) -> DataFrame:
        """All rows taken in so far."""
        return spark.read.schema(self.columns).parquet(self.path)

    def current(self, spark: SparkSession) -> DataFrame:
        return self.reduce(self.rows(spark))


def results_ingest(path: str, checkpoint: str) -> Ingest:
    """Recogniser results: the first written one of each model and audio file
    counts, so a late row with an earlier time takes the place of a later one."""
    columns = "model string, audio_file string, output_id long, written_at timestamp_ntz, raw_text string, token_ids array<int>"
    names = ("model", "audio_file", "output_id", "written_at", "raw_text", "token_ids")
    return Ingest(path, checkpoint, columns, lambda rows: rows.select(*names), results_upsert)


def fetch_ledger(path: str, checkpoint: str) -> Ingest:
    """Download attempts: the outcome of each episode from all of its attempts,
    repeated ones counted once."""
    columns = "attempt_id long, episode_id long, attempted_at timestamp_ntz, bytes long, error string"
    names = ("attempt_id", "episode_id", "attempted_at", "bytes", "error")
    return Ingest(path, checkpoint, columns, lambda rows: rows.select(*names), retry_outcome)


def listing_ingest(path: str, checkpoint: str) -> Ingest:
    """Listing pages, parsed once as they arrive: each episode as its latest
    page lists it. Pages that cannot be read have no ``doc`` (``unreadable``)."""
    episode = ", ".join(f"{name}: string" for name in EPISODE_COLUMNS)
    columns = f"page_id long, programme_id long, year int, http_status int, fetched_at timestamp_ntz, doc array<struct<{episode}>>"
    names = ("page_id", "programme_id", "year", "http_status", "fetched_at")
    return Ingest(path, checkpoint, columns, lambda pages: parse_pages(pages.select(*names, "body")), _latest)


def _latest(pages: DataFrame) -> DataFrame:
    return latest_episodes(episodes_of(pages, ("page_id", "fetched_at")))


def unreadable(pages: DataFrame) -> DataFrame:
    """Pages taken in that hold no listing, to be fetched again."""
    return unreadable_pages(pages).dropDuplicates(["page_id"])
