"""The download job: fetch each episode's media with bounded retries.

A fetcher is a user object with ``fetch(url, dest) -> bytes written`` and
``discard(dest)``; it may raise. Each work row gets up to three attempts in
one pass, stopping at the first that does not raise; every attempt is logged
with its time, size and error, in the layout of the download log. A response
under 1000 bytes is an error page: the file is discarded. After the first
pass the rows that did not end with a good file get a second pass.

Fetching runs inside ``mapInPandas`` on the executors, one fetcher per Python
worker; the work list is spread by ``repartition`` so one slow host does not
hold a whole partition of a skewed list. The content never passes through
Spark: fetchers write to the target path on shared storage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlance.operators.downloads import TOO_SMALL_BYTES
from parlance.operators.inference import loaded, model_key

MAX_ATTEMPTS = 3

ATTEMPT_SCHEMA = T.StructType(
    [
        T.StructField("eid", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("raw_path", T.StringType()),
        T.StructField("pass_no", T.IntegerType()),
        T.StructField("attempt_no", T.IntegerType()),
        T.StructField("attempted_at", T.TimestampNTZType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


def fetch_pass(
    work: DataFrame, factory: Callable, name: str, pass_no: int, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Attempt rows of one pass over ``work`` (eid, url, raw_path)."""

    key = model_key(name, factory)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fetcher = loaded(key, factory)
        for pdf in batches:
            out = []
            for eid, url, dest in zip(pdf["eid"], pdf["url"], pdf["raw_path"]):
                for attempt in range(1, max_attempts + 1):
                    at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                    try:
                        size = fetcher.fetch(url, dest)
                    except Exception as exc:
                        out.append((eid, url, dest, pass_no, attempt, at, None, f"{type(exc).__name__}: {exc}"))
                        continue
                    if size < TOO_SMALL_BYTES:
                        fetcher.discard(dest)
                    out.append((eid, url, dest, pass_no, attempt, at, size, None))
                    break
            yield pd.DataFrame(out, columns=[f.name for f in ATTEMPT_SCHEMA.fields])

    # a stated number of partitions: small work lists would else end up in one task
    tasks = work.sparkSession.sparkContext.defaultParallelism * 4
    spread = work.select("eid", "url", "raw_path").repartition(tasks, "eid")
    return spread.mapInPandas(run, ATTEMPT_SCHEMA)


def pass_outcome(attempts: DataFrame) -> DataFrame:
    """Per eid: the state its latest pass ended in.

    'downloaded' when the last attempt of the latest pass succeeded with at
    least 1000 bytes, 'too_small' when it succeeded with fewer, else 'failed'.
    """
    last = attempts.groupBy("eid").agg(
        F.max(F.struct("pass_no", "attempt_no", "bytes", "error", "url", "raw_path")).alias("l"),
        F.count(F.lit(1)).alias("attempts"),
    )
    state = (
        F.when(F.col("l.error").isNotNull(), "failed")
        .when(F.col("l.bytes") < TOO_SMALL_BYTES, "too_small")
        .otherwise("downloaded")
    )
    return last.select(
        "eid", F.col("l.url").alias("url"), F.col("l.raw_path").alias("raw_path"),
        F.col("l.pass_no").alias("passes"), F.col("attempts").cast("bigint").alias("attempts"),
        F.col("l.bytes").alias("bytes"), state.alias("state"),
    )
