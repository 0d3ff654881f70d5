"""Model-hosting jobs: separation, enhancement and recognition.

Each job takes a model factory; without one it runs the plain baseline
models, so the whole chain can be exercised without trained weights.
Model output that is used twice (rows kept and failures) is checkpointed
once, so a model never runs twice over the same input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlance.functions.paths import base_name
from parlance.operators import inference as host
from parlance.operators import signal as sig
from parlance.operators.baseline_models import LoudSampleCounter, MovingAverageSeparator, PeakNormaliser
from parlance.operators.stage_table import StageTable
from parlance.plans.signal import mono_16k_job
from parlance.session import materialize, output_dir
from parlance.sources.tables import read_table

# Blocks of 150 frames (60,000 samples, 3.75 s at 16 kHz) per separation call.
SEPARATION_BLOCK_FRAMES = 150
RECOGNITION_BATCH = 64


def vocals_from_stems(stems: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(vocals frames of recordings whose blocks all succeeded, failed ids).

    The failed ids are written first: they are few, and once their size is known
    the vocals need no shuffle to leave them out."""
    failed = materialize(stems.where(F.col("error").isNotNull()).select("audio_id").distinct())
    vocals = (
        stems.where(F.col("stem") == "vocals")
        .select("audio_id", "frame_no", "samples")
    )
    return sig.join_recordings(vocals, failed, "left_anti"), failed


def stem_split(
    spark: SparkSession,
    root: str,
    factory: Callable = MovingAverageSeparator,
    model_name: str = "separator",
) -> DataFrame:
    """Vocals of every recording; a recording with a failing block yields nothing."""
    frames = read_table(spark, root, "frames")
    stems = materialize(host.separate_blocks(frames, model_name, factory, SEPARATION_BLOCK_FRAMES, ("vocals",)))
    return vocals_from_stems(stems)[0]


def separated_vocals(frames: DataFrame, recordings: DataFrame, factory: Callable, model_name: str) -> tuple[DataFrame, DataFrame]:
    """Vocals of these recordings as mono frames at 16 kHz, and the ids of those
    that the model fails on. Frames of other recordings are left out."""
    wanted = sig.join_recordings(frames, recordings.select("audio_id"), "left_semi")
    stems = materialize(host.separate_blocks(wanted, model_name, factory, SEPARATION_BLOCK_FRAMES, ("vocals",)))
    vocals, failed = vocals_from_stems(stems)
    return sig.at_rate(vocals, recordings), failed


VOCALS_COLUMNS = "audio_id long, frame_no long, samples array<double>"


def vocals_job(
    spark: SparkSession,
    root: str,
    factory: Callable = MovingAverageSeparator,
    model_name: str = "separator",
) -> DataFrame:
    """Separate every recording without vocals output yet; keep its vocals as
    mono frames at 16 kHz.

    A recording is done when a listing of files holds ``vocals/<base name>`` of
    its path, or when an earlier run finished it; one without a path is never
    listed. Recordings that the model fails on are kept in a table of their own
    and tried again by the next run, as are those that a stopped run left
    half-written.
    """
    recordings = read_table(spark, root, "recordings")
    frames = read_table(spark, root, "frames")
    listed = read_table(spark, root, "media_files").select("path").unionByName(read_table(spark, root, "vocals_files").select("path"))
    path = F.concat(F.lit("vocals/"), base_name(F.col("path")))
    missing = recordings.withColumn("path", path).join(listed, "path", "left_anti").select("audio_id", "sample_rate")
    table = StageTable(spark, output_dir(spark, "vocals", root), VOCALS_COLUMNS, part="frame_no")
    todo = materialize(missing.join(table.unfinished(frames), "audio_id"))
    vocals, failed = separated_vocals(frames, todo, factory, model_name)
    table.add(vocals, todo.join(failed, "audio_id", "left_anti"))
    failed.write.mode("overwrite").parquet(output_dir(spark, "vocals_failed", root))
    return table.read()


def enhance_map(
    spark: SparkSession,
    root: str,
    factory: Callable = PeakNormaliser,
    model_name: str = "enhancer",
) -> DataFrame:
    """Every speech chunk through the enhancer, keyed by (audio_id, seg_no)."""
    frames = read_table(spark, root, "frames")
    slices = sig.segment_slice(sig.segments_from_frames(frames), frames)
    return host.map_waveforms(slices, ["audio_id", "seg_no"], model_name, factory)


TEXT = T.StructType([T.StructField("text", T.StringType())])


def usable_length(low: float = 1.0, high: float = 30.0):
    """Chunks at 16 kHz that a recogniser takes: ``low`` to under ``high`` seconds."""
    seconds = (F.col("end") - F.col("start")) / sig.TARGET_RATE
    return (seconds >= low) & (seconds < high)


def chunk_keys(segments: DataFrame, recordings: DataFrame) -> DataFrame:
    """``segments`` with ``key``, the path of each chunk's file."""
    names = sig.chunk_names(segments, recordings).select("audio_id", "seg_no", F.concat_ws("/", "folder", "name").alias("key"))
    return segments.join(names, ["audio_id", "seg_no"])


def batched_inference(
    spark: SparkSession,
    root: str,
    factory: Callable = LoudSampleCounter,
    model_name: str = "recogniser",
    n: int = RECOGNITION_BATCH,
) -> DataFrame:
    """Recognise every speech chunk of one to thirty seconds, up to ``n`` in one
    call of the model.

    Chunks are cut from the mono recordings at 16 kHz. One row per chunk that
    the model got: ``key`` is its file's path; where the model raised, ``text``
    is null and ``error`` says why.
    """
    mono = mono_16k_job(spark, root)
    segments = materialize(sig.speech_segments(sig.frame_energy(mono)).where(usable_length()))
    keys = chunk_keys(segments, read_table(spark, root, "recordings")).select("audio_id", "seg_no", "key")
    chunks = sig.slice_mono(segments, mono).select("audio_id", "seg_no", "samples")
    found = host.recognise(chunks, ["audio_id", "seg_no"], ["samples"], model_name, factory, TEXT, n)
    return found.join(keys, ["audio_id", "seg_no"]).select("audio_id", "seg_no", "key", "text", "error")
