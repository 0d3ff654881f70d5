"""Download jobs: media names, artifact state, the attempt ledger, to-do list."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.operators import downloads as ops
from parlance.operators import fetch
from parlance.plans.crawl import episodes
from parlance.session import output_dir
from parlance.sources.tables import read_table


def media_name_parts(spark: SparkSession, root: str) -> DataFrame:
    return ops.media_name_parts(episodes(spark, root))


def artifact_paths(spark: SparkSession, root: str) -> DataFrame:
    return ops.artifact_paths(episodes(spark, root))


def artifact_states(spark: SparkSession, root: str) -> DataFrame:
    return ops.artifact_states(artifact_paths(spark, root), read_table(spark, root, "media_files"))


def retry_outcome(spark: SparkSession, root: str) -> DataFrame:
    return ops.retry_outcome(read_table(spark, root, "fetch_log"))


def retry_sweep(spark: SparkSession, root: str) -> DataFrame:
    return ops.retry_sweep(read_table(spark, root, "fetch_log"))


def download_todo(spark: SparkSession, root: str) -> DataFrame:
    """One read of the listings: paths and URL come from the same episode rows."""
    paths = ops.episode_paths(episodes(spark, root))
    return ops.download_todo(
        ops.artifact_states(paths, read_table(spark, root, "media_files")), retry_outcome(spark, root)
    )


def episode_download_job(spark: SparkSession, root: str, fetcher_factory: Callable) -> DataFrame:
    """Fetch every episode on the download work list, sweep failures once more.

    Writes the attempt log and returns the outcome per episode with its
    16 kHz target path. Conversion to 16 kHz mono happens on decoded audio
    (``mono_16k_job``); the codec is not part of Spark's work. The
    fetcher decides where media are stored; see ``operators.fetch``.
    """
    todo = download_todo(spark, root).select("eid", "url", "raw_path")
    paths = artifact_paths(spark, root).select("eid", "path_16k")
    log = output_dir(spark, "download_attempts", root)
    fetch.fetch_pass(todo, fetcher_factory, "fetcher", 1).write.mode("overwrite").parquet(log)
    first = spark.read.parquet(log)
    retry = todo.join(
        fetch.pass_outcome(first).where(F.col("state") != "downloaded").select("eid"), "eid", "left_semi"
    )
    fetch.fetch_pass(retry, fetcher_factory, "fetcher", 2).write.mode("append").parquet(log)
    outcome = fetch.pass_outcome(spark.read.parquet(log))
    return outcome.join(paths, "eid", "left")


# --- reference SQL (DuckDB) ---------------------------------------------------

RETRY_OUTCOME_SQL = """
WITH a AS (SELECT DISTINCT * FROM fetch_log),
agg AS (SELECT episode_id, count(*) AS attempts, count(*) FILTER (WHERE error IS NOT NULL) AS errors
        FROM a GROUP BY 1),
ok AS (SELECT episode_id, attempted_at, bytes FROM a WHERE error IS NULL
       QUALIFY row_number() OVER (PARTITION BY episode_id ORDER BY attempted_at DESC, attempt_id DESC) = 1)
SELECT g.episode_id, g.attempts, g.errors, o.attempted_at AS last_ok_at, o.bytes AS last_ok_bytes,
       CASE WHEN o.episode_id IS NULL THEN 'failed' WHEN o.bytes < 1000 THEN 'too_small' ELSE 'ok' END AS state
FROM agg g LEFT JOIN ok o USING (episode_id)
"""

RETRY_SWEEP_SQL = """
WITH a AS (SELECT DISTINCT episode_id, attempt_id, attempt_no, error IS NULL AS ok FROM fetch_log),
r AS (SELECT *, row_number() OVER (PARTITION BY episode_id ORDER BY attempt_id) AS rn FROM a),
p AS (SELECT *, sum(CASE WHEN attempt_no = 1 OR rn = 1 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY episode_id ORDER BY attempt_id) AS pass FROM r),
e AS (SELECT episode_id,
             count(*) FILTER (WHERE pass = 1) AS first_pass_attempts,
             max(pass) - 1 AS later_passes,
             bool_or(ok) FILTER (WHERE pass = 1) AS first_ok,
             coalesce(bool_or(ok) FILTER (WHERE pass > 1), false) AS recovered
      FROM p GROUP BY 1)
SELECT episode_id, first_pass_attempts, CAST(later_passes AS BIGINT) AS later_passes, recovered
FROM e WHERE NOT first_ok
"""
