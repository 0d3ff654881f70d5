"""Inventory jobs: stage scans, path parts, to-do lists and progress reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.operators import inventory as ops
from parlance.operators.batches import fixed_size_batches as number_batches
from parlance.operators.transcripts import TAGGED_MODEL
from parlance.operators.downloads import episode_paths
from parlance.plans.crawl import episodes
from parlance.sources.tables import read_table


def _media(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "media_files")


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.stage_counts(_media(spark, root))


def file_scan_flat(spark: SparkSession, root: str) -> DataFrame:
    return ops.file_scan_flat(_media(spark, root), "audios_16k")


def file_scan_recursive(spark: SparkSession, root: str) -> DataFrame:
    return ops.file_scan_recursive(_media(spark, root), "enhanced")


def glob_union_bag(spark: SparkSession, root: str) -> DataFrame:
    return ops.glob_union_bag(_media(spark, root), "enhanced")


def glob_union_set(spark: SparkSession, root: str) -> DataFrame:
    return ops.glob_union_set(_media(spark, root), "enhanced")


def path_parts(spark: SparkSession, root: str) -> DataFrame:
    return ops.path_parts(_media(spark, root))


def separation_todo(spark: SparkSession, root: str) -> DataFrame:
    return ops.separation_todo(_media(spark, root), "audios_16k")


def transcription_todo(spark: SparkSession, root: str) -> DataFrame:
    return ops.transcription_todo(_media(spark, root), read_table(spark, root, "asr_outputs"))


def duration_gate_halfopen(spark: SparkSession, root: str) -> DataFrame:
    return ops.duration_gate_halfopen(file_scan_recursive(spark, root))


def duration_gate_floor_any(spark: SparkSession, root: str) -> DataFrame:
    return ops.duration_gate_floor_any(file_scan_recursive(spark, root))


def duration_gate_floor_between(spark: SparkSession, root: str) -> DataFrame:
    return ops.duration_gate_floor_between(file_scan_recursive(spark, root))


def corpus_hours(spark: SparkSession, root: str) -> DataFrame:
    return ops.corpus_hours(_media(spark, root))


def corpus_progress(spark: SparkSession, root: str) -> DataFrame:
    tagged = read_table(spark, root, "asr_outputs").where(F.col("model") == TAGGED_MODEL)
    return ops.corpus_progress(episode_paths(episodes(spark, root)), _media(spark, root), tagged)


def fixed_size_batches(spark: SparkSession, root: str, n: int = 64) -> DataFrame:
    """Enhanced chunk files numbered into batches of ``n`` in path order."""
    files = file_scan_recursive(spark, root).select("path")
    return number_batches(files, ["path"], n).select("path", "batch_id", "slot")


def transcription_batches(spark: SparkSession, root: str, n: int = 64) -> DataFrame:
    """Resume, gate and batch: which chunks still need transcription, in which batch."""
    todo = ops.duration_gate_halfopen(transcription_todo(spark, root))
    return number_batches(todo, ["path"], n).select("path", "duration_s", "batch_id", "slot")


# --- reference SQL (DuckDB) ---------------------------------------------------

STAGE_COUNTS_SQL = """
SELECT CASE WHEN strpos(path, '/') > 0 THEN split_part(path, '/', 1) ELSE '' END AS folder,
       count(*) AS files,
       count(*) FILTER (WHERE suffix(path, '.mp3')) AS mp3_files,
       sum(length) AS bytes
FROM media_files GROUP BY 1
"""

FILE_SCAN_FLAT_SQL = """
SELECT path, length FROM media_files
WHERE starts_with(path, 'audios_16k/') AND strpos(path[12:], '/') = 0 AND suffix(path, '.mp3')
"""

FILE_SCAN_RECURSIVE_SQL = """
SELECT path, length, duration_s FROM media_files
WHERE starts_with(path, 'enhanced/') AND suffix(path, '.mp3')
"""

GLOB_UNION_BAG_SQL = """
SELECT path FROM media_files
WHERE starts_with(path, 'enhanced/') AND strpos(path[10:], '/') = 0 AND suffix(path, '.mp3')
UNION ALL
SELECT path FROM media_files WHERE starts_with(path, 'enhanced/') AND suffix(path, '.mp3')
"""

GLOB_UNION_SET_SQL = """
SELECT DISTINCT path FROM (
  SELECT path FROM media_files
  WHERE starts_with(path, 'enhanced/') AND strpos(path[10:], '/') = 0 AND suffix(path, '.mp3')
  UNION ALL
  SELECT path FROM media_files WHERE starts_with(path, 'enhanced/') AND suffix(path, '.mp3'))
"""

PATH_PARTS_SQL = """
WITH b AS (
  SELECT path, string_split(path, '/') AS segs FROM media_files
), c AS (
  SELECT path, segs[len(segs)] AS base,
         CASE WHEN len(segs) >= 2 THEN segs[len(segs) - 1] ELSE '' END AS parent FROM b
)
SELECT path, base,
       CASE WHEN regexp_matches(base, '^\\.*[^.].*\\.[^.]*$')
            THEN regexp_extract(base, '^(\\.*[^.].*)\\.[^.]*$', 1) ELSE base END AS stem,
       parent
FROM c
"""

SEPARATION_TODO_SQL = """
SELECT f.path, f.length FROM media_files f
WHERE starts_with(f.path, 'audios_16k/') AND strpos(f.path[12:], '/') = 0 AND suffix(f.path, '.mp3')
  AND NOT EXISTS (SELECT 1 FROM media_files v
                  WHERE v.path = 'vocals/' || string_split(f.path, '/')[-1])
"""

TRANSCRIPTION_TODO_SQL = """
SELECT f.path, f.duration_s FROM media_files f
WHERE starts_with(f.path, 'enhanced/') AND suffix(f.path, '.mp3')
  AND NOT EXISTS (SELECT 1 FROM asr_outputs a WHERE a.model = 'asr-tagged' AND a.audio_file = f.path)
"""

DURATION_GATE_HALFOPEN_SQL = """
SELECT path, duration_s FROM media_files
WHERE starts_with(path, 'enhanced/') AND suffix(path, '.mp3') AND duration_s >= 1 AND duration_s < 30
"""

DURATION_GATE_FLOOR_ANY_SQL = """
SELECT path, CAST(floor(duration_s) AS BIGINT) AS seconds FROM media_files
WHERE starts_with(path, 'enhanced/') AND suffix(path, '.mp3') AND duration_s IS NOT NULL
  AND (floor(duration_s) >= 5 OR floor(duration_s) <= 30)
"""

DURATION_GATE_FLOOR_BETWEEN_SQL = """
SELECT path, CAST(floor(duration_s) AS BIGINT) AS seconds FROM media_files
WHERE starts_with(path, 'enhanced/') AND suffix(path, '.mp3') AND floor(duration_s) BETWEEN 5 AND 30
"""

CORPUS_HOURS_SQL = """
WITH f AS (
  SELECT duration_s, string_split(path, '/') AS segs FROM media_files
  WHERE starts_with(path, 'enhanced/') AND suffix(path, '.mp3')
), p AS (
  SELECT duration_s, CASE WHEN len(segs) >= 2 THEN segs[len(segs) - 1] ELSE '' END AS parent FROM f
)
SELECT split_part(parent, '-', 1) AS pid, count(*) AS files,
       count(*) FILTER (WHERE duration_s IS NULL) AS unreadable,
       coalesce(sum(duration_s), 0) / 3600.0 AS hours
FROM p GROUP BY 1
"""

FIXED_SIZE_BATCHES_SQL = """
WITH f AS (
  SELECT path, row_number() OVER (ORDER BY path) - 1 AS i FROM media_files
  WHERE starts_with(path, 'enhanced/') AND suffix(path, '.mp3')
)
SELECT path, CAST(i // 64 AS BIGINT) AS batch_id, CAST(i % 64 AS INTEGER) AS slot FROM f
"""

TRANSCRIPTION_BATCHES_SQL = """
WITH todo AS (
  SELECT f.path, f.duration_s FROM media_files f
  WHERE starts_with(f.path, 'enhanced/') AND suffix(f.path, '.mp3')
    AND f.duration_s >= 1 AND f.duration_s < 30
    AND NOT EXISTS (SELECT 1 FROM asr_outputs a WHERE a.model = 'asr-tagged' AND a.audio_file = f.path)
), r AS (SELECT path, duration_s, row_number() OVER (ORDER BY path) - 1 AS i FROM todo)
SELECT path, duration_s, CAST(i // 64 AS BIGINT) AS batch_id, CAST(i % 64 AS INTEGER) AS slot FROM r
"""
