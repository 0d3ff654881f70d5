"""Signal jobs: mixdown, resampling, speech segments and chunks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.operators import signal as ops
from parlance.operators.baseline_models import SmoothedLevel
from parlance.operators.inference import score_frames
from parlance.session import materialize, output_dir
from parlance.sources.tables import read_table


def _frames(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "frames")


def _recordings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "recordings")


def mono_mixdown(spark: SparkSession, root: str) -> DataFrame:
    return ops.mono_mixdown(_frames(spark, root))


def channel_select(spark: SparkSession, root: str) -> DataFrame:
    return ops.channel_select(_frames(spark, root))


def resample_fixed_rate(spark: SparkSession, root: str) -> DataFrame:
    rec = _recordings(spark, root)
    other = rec.where(F.col("sample_rate") != ops.TARGET_RATE).select("audio_id")
    mono = ops.mono_mixdown(ops.join_recordings(_frames(spark, root), other, "left_semi"))
    return ops.resample_fixed_rate(mono, rec)


def mono_16k_job(spark: SparkSession, root: str) -> DataFrame:
    """Write every recording as mono 16 kHz frames; a rerun replaces the table."""
    table = output_dir(spark, "frames_16k", root)
    ops.mono_16k(_frames(spark, root), _recordings(spark, root)).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def duration_from_samples(spark: SparkSession, root: str) -> DataFrame:
    return ops.duration_from_samples(_frames(spark, root), _recordings(spark, root))


def flatten_estimate(spark: SparkSession, root: str) -> DataFrame:
    return ops.flatten_estimate(_frames(spark, root))


def frame_energy(spark: SparkSession, root: str) -> DataFrame:
    return ops.frame_energy(ops.mono_mixdown(_frames(spark, root)))


def speech_segments(spark: SparkSession, root: str) -> DataFrame:
    return ops.segments_from_frames(_frames(spark, root))


def chunk_names(spark: SparkSession, root: str) -> DataFrame:
    return ops.chunk_names(speech_segments(spark, root), _recordings(spark, root))


def segment_slice(spark: SparkSession, root: str) -> DataFrame:
    frames = _frames(spark, root)
    return ops.segment_slice(ops.segments_from_frames(frames), frames)


def chunk_duration_gate(spark: SparkSession, root: str) -> DataFrame:
    return ops.chunk_duration_gate(speech_segments(spark, root), _recordings(spark, root))


def chunks(spark: SparkSession, root: str) -> DataFrame:
    """Named chunks with their samples; recordings that lack frames of their
    speech are left out before anything is cut."""
    frames = _frames(spark, root)
    segs = materialize(ops.segments_from_frames(frames))
    whole = materialize(segs.join(ops.incomplete_recordings(segs, frames), "audio_id", "left_anti"))
    rows = ops.segment_slice(whole, frames).join(ops.chunk_names(whole, _recordings(spark, root)), ["audio_id", "seg_no"])
    return rows.select("audio_id", "seg_no", "folder", "name", "start", "end", "samples")


def chunk_build_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the chunk table partitioned by folder.

    Dynamic partition overwrite: a rerun replaces only the folders it writes.
    """
    table = output_dir(spark, "chunks", root)
    rows = chunks(spark, root)
    writer = rows.hint("rebalance", "folder").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("folder").parquet(table)
    # the schema keeps folder names of digits alone from turning into numbers
    return spark.read.schema(rows.schema).parquet(table).select(
        "audio_id", "seg_no", "folder", "name", "start", "end", "samples"
    )


def voice_activity_job(
    spark: SparkSession, root: str, scorer: Callable = SmoothedLevel, model_name: str = "speech-scorer",
    threshold: float = ops.ENERGY_THRESHOLD, pad: int = ops.MIN_GAP_SAMPLES, block_frames: int = 1500,
) -> DataFrame:
    """Cut speech chunks where a user scorer hears speech, with some audio
    around them, and write them; a rerun replaces the table.

    Works on the mono recordings at 16 kHz. Frames that score ``threshold`` or
    more become segments, which then grow by ``pad`` samples at both ends.
    """
    mono = mono_16k_job(spark, root)
    scored = materialize(score_frames(mono, model_name, scorer, block_frames))
    lengths = scored.groupBy("audio_id").agg(F.sum("n").alias("n_samples"))
    segments = ops.speech_segments(scored.withColumn("active", F.col("score") >= threshold))
    cut = ops.slice_mono(materialize(ops.pad_segments(materialize(segments), lengths)), mono)
    table = output_dir(spark, "speech_chunks", root)
    cut.select("audio_id", "seg_no", "start", "end", "samples").write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def pad_to_batch(spark: SparkSession, root: str, n: int = 8) -> DataFrame:
    return ops.pad_to_batch(segment_slice(spark, root), n)


def prompt_prefix_concat(spark: SparkSession, root: str) -> DataFrame:
    frames = _frames(spark, root)
    return ops.prompt_prefix_concat(segment_slice(spark, root), ops.prompt_samples(frames))


# --- reference SQL (DuckDB) ---------------------------------------------------
# Sample-level statements: one row per sample, the plainest form of each rule.

_CH0 = "(SELECT DISTINCT audio_id, frame_no, samples FROM frames WHERE channel = 0)"

_CH0_SAMPLES = f"""(
  SELECT audio_id, frame_no * 400 + generate_subscripts(samples, 1) - 1 AS p, unnest(samples) AS v
  FROM {_CH0})"""

_MONO = """(
  WITH f AS (SELECT DISTINCT audio_id, channel, frame_no, samples FROM frames),
  s AS (SELECT audio_id, frame_no, channel, generate_subscripts(samples, 1) AS j,
               unnest(samples) AS v FROM f),
  m AS (SELECT audio_id, frame_no, j, avg(CAST(v AS DOUBLE)) AS v FROM s GROUP BY ALL)
  SELECT audio_id, frame_no, list(v ORDER BY j) AS samples FROM m GROUP BY audio_id, frame_no)"""

_ENERGY = f"""(
  SELECT audio_id, frame_no, CAST(len(samples) AS INTEGER) AS n,
         sqrt(list_sum(list_transform(samples, lambda x: x * x)) / len(samples)) AS rms
  FROM {_MONO})"""

_SEGMENTS = f"""(
  WITH e AS (SELECT * FROM {_ENERGY} WHERE rms >= 0.02),
  a AS (SELECT audio_id, frame_no, n,
               frame_no - row_number() OVER (PARTITION BY audio_id ORDER BY frame_no) AS g FROM e),
  runs AS (SELECT audio_id, min(frame_no) AS first, max(frame_no) AS last,
                  arg_max(n, frame_no) AS n_last FROM a GROUP BY audio_id, g),
  kept AS (SELECT audio_id, first * 400 AS start, last * 400 + n_last AS stop FROM runs
           WHERE last - first + 1 >= 10),
  flag AS (SELECT *, CASE WHEN lag(stop) OVER w IS NULL OR start - lag(stop) OVER w >= 1600
                          THEN 1 ELSE 0 END AS new
           FROM kept WINDOW w AS (PARTITION BY audio_id ORDER BY start)),
  grp AS (SELECT *, sum(new) OVER (PARTITION BY audio_id ORDER BY start) AS grp FROM flag)
  SELECT audio_id, CAST(grp - 1 AS BIGINT) AS seg_no, CAST(min(start) AS BIGINT) AS start,
         CAST(max(stop) AS BIGINT) AS "end"
  FROM grp GROUP BY audio_id, grp)"""

_SLICES = f"""(
  SELECT s.audio_id, s.seg_no, s.start, s."end", s."end" - s.start AS n,
         list(c.v ORDER BY c.p) AS samples
  FROM {_SEGMENTS} s JOIN {_CH0_SAMPLES} c
    ON c.audio_id = s.audio_id AND c.p >= s.start AND c.p < s."end"
  GROUP BY ALL)"""

_RESAMPLED = f"""(
  WITH x AS (
    SELECT audio_id, frame_no * 400 + generate_subscripts(samples, 1) - 1 AS k, unnest(samples) AS v
    FROM {_MONO}),
  info AS (
    SELECT r.audio_id, CAST(r.sample_rate AS BIGINT) AS rate, count(*) AS n
    FROM recordings r JOIN x USING (audio_id) WHERE r.sample_rate <> 16000 GROUP BY ALL),
  js AS (SELECT audio_id, rate, unnest(range(0, (n - 1) * 16000 // rate + 1)) AS j FROM info),
  pts AS (SELECT audio_id, j, (j * rate) // 16000 AS k0, j * rate - ((j * rate) // 16000) * 16000 AS rem
          FROM js),
  val AS (
    SELECT p.audio_id, p.j,
           CASE WHEN p.rem = 0 THEN a.v ELSE a.v + (b.v - a.v) * (p.rem / 16000.0) END AS v
    FROM pts p JOIN x a ON a.audio_id = p.audio_id AND a.k = p.k0
    LEFT JOIN x b ON b.audio_id = p.audio_id AND b.k = p.k0 + 1)
  SELECT audio_id, CAST(j // 400 AS BIGINT) AS frame_no, list(v ORDER BY j) AS samples
  FROM val GROUP BY 1, 2)"""

CHANNEL_SELECT_SQL = f"SELECT audio_id, frame_no, samples FROM {_CH0}"

MONO_MIXDOWN_SQL = f"SELECT audio_id, frame_no, samples FROM {_MONO}"

FRAME_ENERGY_SQL = f"SELECT *, rms >= 0.02 AS active FROM {_ENERGY}"

SPEECH_SEGMENTS_SQL = f"SELECT * FROM {_SEGMENTS}"

SEGMENT_SLICE_SQL = f"SELECT * FROM {_SLICES}"

RESAMPLE_FIXED_RATE_SQL = f"SELECT * FROM {_RESAMPLED}"

MONO_16K_JOB_SQL = f"""
SELECT m.* FROM {_MONO} m JOIN recordings r USING (audio_id) WHERE r.sample_rate = 16000
UNION ALL
SELECT * FROM {_RESAMPLED}
"""

DURATION_FROM_SAMPLES_SQL = f"""
SELECT c.audio_id, CAST(sum(len(c.samples)) AS BIGINT) AS n_samples,
       CAST(floor(sum(len(c.samples)) / r.sample_rate) AS BIGINT) AS seconds
FROM {_CH0} c JOIN recordings r USING (audio_id) GROUP BY c.audio_id, r.sample_rate
"""

FLATTEN_ESTIMATE_SQL = """
WITH f AS (SELECT DISTINCT audio_id, channel, frame_no, samples FROM frames),
n AS (SELECT audio_id, sum(len(samples)) AS n FROM f WHERE channel = 0 GROUP BY 1),
s AS (SELECT f.audio_id, f.channel * n.n + f.frame_no * 400 + generate_subscripts(f.samples, 1) - 1 AS p,
             unnest(f.samples) AS v FROM f JOIN n USING (audio_id))
SELECT audio_id, CAST(p // 400 AS BIGINT) AS frame_no, list(v ORDER BY p) AS samples FROM s GROUP BY 1, 2
"""

CHUNK_NAMES_SQL = f"""
WITH s AS (SELECT * FROM {_SEGMENTS}),
r AS (SELECT audio_id, string_split(path, '/')[-1] AS base FROM recordings)
SELECT s.audio_id, s.seg_no,
       coalesce(CASE WHEN regexp_matches(r.base, '^\\.*[^.].*\\.[^.]*$')
                     THEN regexp_extract(r.base, '^(\\.*[^.].*)\\.[^.]*$', 1) ELSE r.base END,
                CAST(s.audio_id AS VARCHAR)) AS folder,
       printf('%03d-%d-%d.mp3', s.seg_no, s.start, s."end") AS name
FROM s LEFT JOIN r USING (audio_id)
"""

CHUNK_DURATION_GATE_SQL = f"""
SELECT s.audio_id, s.seg_no, (s."end" - s.start) / r.sample_rate AS seconds
FROM {_SEGMENTS} s JOIN recordings r USING (audio_id)
WHERE (s."end" - s.start) / r.sample_rate >= 1 AND (s."end" - s.start) / r.sample_rate < 30
"""

PAD_TO_BATCH_SQL = f"""
WITH s AS (SELECT *, (row_number() OVER (ORDER BY audio_id, seg_no) - 1) // 8 AS batch_id FROM {_SLICES}),
b AS (SELECT *, max(len(samples)) OVER (PARTITION BY batch_id) AS padded_len FROM s)
SELECT audio_id, seg_no, CAST(batch_id AS BIGINT) AS batch_id, CAST(padded_len AS BIGINT) AS padded_len,
       list_concat(samples, list_transform(range(padded_len - len(samples)), lambda x: CAST(0 AS FLOAT))) AS samples
FROM b
"""

PROMPT_PREFIX_CONCAT_SQL = f"""
WITH p AS (SELECT list(v ORDER BY p) AS prompt FROM {_CH0_SAMPLES} WHERE audio_id = 5 AND p < 8000)
SELECT s.audio_id, s.seg_no, CAST(16000 + len(s.samples) AS BIGINT) AS n,
       list_concat(p.prompt, list_transform(range(8000), lambda x: CAST(0 AS FLOAT)), s.samples) AS samples
FROM {_SLICES} s, p
"""
