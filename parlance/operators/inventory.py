"""File inventory: stage scans, path parts, to-do lists and progress.

The corpus lives in stage folders (``audios``, ``audios_16k``, ``vocals``,
``chunks``, ``enhanced``). The inventory table lists every file once with its
size and, when readable, its duration. Stages find their input by scanning a
folder: flat (files directly in it) or recursive (any depth). Prefix tests
are written as ``startswith`` so Parquet can skip row groups by path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlance.functions.paths import base_name, is_mp3, parent_name, stem, top_folder


def stage_counts(media_files: DataFrame) -> DataFrame:
    """Files, mp3 files and bytes per top-level stage folder."""
    return (
        media_files.select(
            top_folder(F.col("path")).alias("folder"), "length", is_mp3(F.col("path")).alias("mp3")
        )
        .groupBy("folder")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count(F.when(F.col("mp3"), F.lit(1))).alias("mp3_files"),
            F.sum("length").alias("bytes"),
        )
    )


def scan_flat(media_files: DataFrame, root: str) -> DataFrame:
    """mp3 files lying directly in ``root``, not in its subfolders."""
    prefix = root.rstrip("/") + "/"
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    return media_files.where(
        F.col("path").startswith(prefix) & ~rest.contains("/") & is_mp3(F.col("path"))
    )


def scan_recursive(media_files: DataFrame, root: str) -> DataFrame:
    """mp3 files under ``root`` at any depth, each once."""
    prefix = root.rstrip("/") + "/"
    return media_files.where(F.col("path").startswith(prefix) & is_mp3(F.col("path")))


def file_scan_flat(media_files: DataFrame, root: str = "audios_16k") -> DataFrame:
    return scan_flat(media_files, root).select("path", "length")


def file_scan_recursive(media_files: DataFrame, root: str = "enhanced") -> DataFrame:
    return scan_recursive(media_files, root).select("path", "length", "duration_s")


def glob_union_bag(media_files: DataFrame, root: str = "enhanced") -> DataFrame:
    """Flat scan followed by recursive scan: top-level files appear twice."""
    return scan_flat(media_files, root).select("path").unionByName(
        scan_recursive(media_files, root).select("path")
    )


def glob_union_set(media_files: DataFrame, root: str = "enhanced") -> DataFrame:
    """The two scans combined so each file occurs once.

    Every flat hit is also a recursive hit and inventory paths are unique,
    so the recursive scan alone is the set union - no distinct, no shuffle.
    """
    return scan_recursive(media_files, root).select("path")


def path_parts(media_files: DataFrame) -> DataFrame:
    """Base name, stem and parent folder name of every path."""
    base = base_name(F.col("path"))
    return media_files.select(
        "path",
        base.alias("base"),
        stem(base).alias("stem"),
        parent_name(F.col("path")).alias("parent"),
    )


def separation_todo(media_files: DataFrame, root: str = "audios_16k") -> DataFrame:
    """16 kHz files whose vocals output does not exist yet."""
    cand = file_scan_flat(media_files, root).withColumn(
        "_target", F.concat(F.lit("vocals/"), base_name(F.col("path")))
    )
    done = media_files.select(F.col("path").alias("_target"))
    return cand.join(done, "_target", "left_anti").select("path", "length")


def transcription_todo(
    media_files: DataFrame, asr_outputs: DataFrame, model: str = "asr-tagged", root: str = "enhanced"
) -> DataFrame:
    """Chunk files without a saved result of ``model`` (exact path match)."""
    files = scan_recursive(media_files, root).select("path", "duration_s")
    done = asr_outputs.where(F.col("model") == model).select(F.col("audio_file").alias("path"))
    return files.join(done, "path", "left_anti")


def duration_gate_halfopen(files: DataFrame, low: float = 1.0, high: float = 30.0) -> DataFrame:
    """Keep files with low <= duration_s < high (real seconds)."""
    return files.where((F.col("duration_s") >= low) & (F.col("duration_s") < high)).select(
        "path", "duration_s"
    )


def _floor_seconds(files: DataFrame) -> DataFrame:
    return files.where(F.col("duration_s").isNotNull()).select(
        "path", F.floor("duration_s").cast("bigint").alias("seconds")
    )


def duration_gate_floor_any(files: DataFrame, low: int = 5, high: int = 30) -> DataFrame:
    """Whole seconds, kept when >= low OR <= high: every readable file passes."""
    s = F.col("seconds")
    return _floor_seconds(files).where((s >= low) | (s <= high))


def duration_gate_floor_between(files: DataFrame, low: int = 5, high: int = 30) -> DataFrame:
    """Whole seconds between low and high inclusive."""
    return _floor_seconds(files).where(F.col("seconds").between(low, high))


def corpus_hours(media_files: DataFrame, root: str = "enhanced") -> DataFrame:
    """Hours of enhanced chunks per programme, with unreadable-file counts."""
    files = file_scan_recursive(media_files, root)
    pid = F.substring_index(parent_name(F.col("path")), "-", 1)
    return (
        files.select(pid.alias("pid"), "duration_s")
        .groupBy("pid")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count(F.when(F.col("duration_s").isNull(), F.lit(1))).alias("unreadable"),
            (F.coalesce(F.sum("duration_s"), F.lit(0.0)) / 3600.0).alias("hours"),
        )
    )


def corpus_progress(paths: DataFrame, media_files: DataFrame, tagged_files: DataFrame) -> DataFrame:
    """How far each episode has come through the stages.

    ``paths`` are ``(eid, pid, raw_path, path_16k)`` of the episodes,
    ``tagged_files`` the audio files with a result of the tagged recogniser.
    The three single-file checks (raw, 16 kHz, vocals) are one join: each
    episode lists its three expected paths, joined once to the inventory and
    folded back per episode. Chunk and enhanced counts are aggregated per
    stem folder first, then joined to the episodes.
    """
    ep = paths.where(F.col("raw_path").isNotNull() & F.col("path_16k").isNotNull()).withColumn(
        "stem", F.concat("pid", F.lit("-"), "eid")
    )
    expected = ep.select(
        "eid",
        "stem",
        F.explode(
            F.array(
                F.struct(F.lit("raw").alias("kind"), F.col("raw_path").alias("path")),
                F.struct(F.lit("16k").alias("kind"), F.col("path_16k").alias("path")),
                F.struct(
                    F.lit("vocals").alias("kind"),
                    F.concat(F.lit("vocals/"), "stem", F.lit(".mp3")).alias("path"),
                ),
            )
        ).alias("x"),
    ).select("eid", "stem", "x.kind", "x.path")
    inventory = media_files.select("path", F.lit(True).alias("_hit"))
    flags = (
        expected.join(inventory, "path", "left")
        .groupBy("eid")
        .agg(
            F.first("stem").alias("stem"),
            *[
                F.max(F.coalesce((F.col("kind") == k) & F.col("_hit"), F.lit(False))).alias(name)
                for k, name in (("raw", "has_raw"), ("16k", "has_16k"), ("vocals", "has_vocals"))
            ]
        )
    )
    seg = F.split(F.col("path"), "/")
    staged = media_files.where(
        (F.col("path").startswith("chunks/") | F.col("path").startswith("enhanced/"))
        & is_mp3(F.col("path"))
        & (F.size(seg) >= 3)
    ).select("path", F.get(seg, 0).alias("stage"), F.get(seg, 1).alias("stem"))
    done = tagged_files.select(F.col("audio_file").alias("path")).distinct().withColumn(
        "_done", F.lit(True)
    )
    per_stem = (
        staged.join(done, "path", "left")
        .groupBy("stem")
        .agg(
            F.count(F.when(F.col("stage") == "chunks", F.lit(1))).alias("chunks"),
            F.count(F.when(F.col("stage") == "enhanced", F.lit(1))).alias("enhanced"),
            F.count(F.when((F.col("stage") == "enhanced") & F.col("_done"), F.lit(1))).alias(
                "transcribed"
            ),
        )
    )
    out = flags.join(per_stem, "stem", "left")
    return out.select(
        "eid",
        "has_raw",
        "has_16k",
        "has_vocals",
        F.coalesce("chunks", F.lit(0)).cast("bigint").alias("chunks"),
        F.coalesce("enhanced", F.lit(0)).cast("bigint").alias("enhanced"),
        F.coalesce("transcribed", F.lit(0)).cast("bigint").alias("transcribed"),
    )
