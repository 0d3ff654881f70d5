"""Audio as tables: fixed-length frames, mixdown, resampling, speech segments.

Recordings are stored as frames of 400 samples (the last frame of a
recording may be shorter), one row per (audio_id, channel, frame_no). One
hour at 16 kHz is 57.6 M samples; frames keep both the row count and the row
size bounded, and every operator here works frame-local:

* per-sample arithmetic is array higher-order functions inside a row;
* anything that needs neighbouring frames (resampling, flattening, slicing)
  explodes each frame to the few output frames that need it and regroups by
  output frame, so groups stay a handful of frames even for a recording that
  holds a large share of all rows;
* frames delivered twice are exact copies and are dropped by key, or by
  ``array_distinct`` inside the small regrouped rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parlance.functions.paths import base_name, chunk_file_name, stem
from parlance.session import materialize

FRAME = 400
TARGET_RATE = 16_000
ENERGY_THRESHOLD = 0.02
MIN_SPEECH_FRAMES = 10
MIN_GAP_SAMPLES = 1_600
PROMPT_AUDIO_ID = 5
PROMPT_FRAMES = 20
SILENCE_SAMPLES = 8_000
# Frames per block for the two-level scans over run boundaries.
RUN_BLOCK_FRAMES = 8_192
# Frames per block when stored frames are looked up for segments.
LOOKUP_BLOCK_FRAMES = 64
# Groups that a recording's frames are dealt over in joins with its facts.
RECORDING_PARTS = 64


def _ordered_concat(parts: Column, key: str, value: str) -> Column:
    """Concatenate ``value`` arrays of collected structs in ``key`` order."""
    return F.flatten(F.transform(F.sort_array(parts), lambda p: p[value]))


def join_recordings(
    rows: DataFrame, recordings: DataFrame, how: str = "inner", part: str = "frame_no", parts: int = RECORDING_PARTS
) -> DataFrame:
    """Join frames or chunks to a table with one row per recording.

    The join key has a part number taken from column ``part`` beside the
    recording, and each recording's row is repeated once for each part. A
    long recording so spreads over ``parts`` groups instead of one task.
    """
    numbered = rows.withColumn("_part", F.coalesce(F.pmod(F.col(part), F.lit(parts)), F.lit(0)).cast("int"))
    repeated = recordings.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return numbered.join(repeated, ["audio_id", "_part"], how).drop("_part")


# --- channels ---------------------------------------------------------------


def channel_select(frames: DataFrame, channel: int = 0) -> DataFrame:
    """Frames of one channel, each (audio_id, frame_no) once."""
    return (
        frames.where(F.col("channel") == channel)
        .select("audio_id", "frame_no", "samples")
        .dropDuplicates(["audio_id", "frame_no"])
    )


def mono_mixdown(frames: DataFrame, *within: str) -> DataFrame:
    """Per (audio_id, frame_no): the per-sample mean over the channels, in double.

    Columns named in ``within`` stay, and frames that differ in them are mixed apart."""
    grouped = frames.groupBy("audio_id", *within, "frame_no").agg(
        F.sort_array(F.array_distinct(F.collect_list(F.struct("channel", "samples")))).alias("chs")
    )
    n_ch = F.size("chs")
    first = F.col("chs")[0]["samples"]

    def mean_at(_x: Column, j: Column) -> Column:
        total = F.aggregate(
            "chs", F.lit(0.0), lambda acc, c: acc + F.get(c["samples"], j).cast("double")
        )
        return total / n_ch

    return grouped.select(
        "audio_id", *within, "frame_no", F.transform(first, mean_at).cast("array<double>").alias("samples")
    )


def sample_counts(frames: DataFrame, channel: int = 0) -> DataFrame:
    """Samples per recording in one channel, copies counted once.

    Only frame lengths travel through the shuffles, never the samples.
    """
    lengths = (
        frames.where(F.col("channel") == channel)
        .select("audio_id", "frame_no", F.size("samples").alias("len"))
        .groupBy("audio_id", "frame_no")
        .agg(F.max("len").alias("len"))
    )
    return lengths.groupBy("audio_id").agg(F.sum("len").cast("bigint").alias("n_samples"))


def duration_from_samples(frames: DataFrame, recordings: DataFrame) -> DataFrame:
    """Whole seconds of each recording from its channel-0 sample count."""
    counts = sample_counts(frames)
    return counts.join(recordings.select("audio_id", "sample_rate"), "audio_id").select(
        "audio_id",
        "n_samples",
        F.floor(F.col("n_samples") / F.col("sample_rate")).cast("bigint").alias("seconds"),
    )


def flatten_estimate(frames: DataFrame) -> DataFrame:
    """All channels row-major in one sequence: position c*N + k, cut into frames."""
    n = sample_counts(frames).select("audio_id", F.col("n_samples").alias("_N"))
    src = join_recordings(frames, n).select(
        "audio_id",
        (F.col("channel") * F.col("_N") + F.col("frame_no") * FRAME).alias("p0"),
        F.size("samples").alias("L"),
        "samples",
    )
    out = src.withColumn(
        "f",
        F.explode(
            F.sequence(F.floor(F.col("p0") / FRAME), F.floor((F.col("p0") + F.col("L") - 1) / FRAME))
        ),
    )
    lo = F.greatest(F.col("f") * FRAME - F.col("p0"), F.lit(0))
    hi = F.least((F.col("f") + 1) * FRAME - F.col("p0"), F.col("L"))
    parts = out.select(
        "audio_id",
        "f",
        F.struct((F.col("p0") + lo).alias("off"), F.slice("samples", lo + 1, hi - lo).alias("part")).alias("x"),
    )
    grouped = parts.groupBy("audio_id", "f").agg(F.array_distinct(F.collect_list("x")).alias("xs"))
    return grouped.select(
        "audio_id",
        F.col("f").cast("bigint").alias("frame_no"),
        _ordered_concat(F.col("xs"), "off", "part").alias("samples"),
    )


# --- resampling ---------------------------------------------------------------


def resample_fixed_rate(mono: DataFrame, recordings: DataFrame, target: int = TARGET_RATE) -> DataFrame:
    """Linear-interpolation resampling of mono frames to ``target`` Hz.

    Output sample j sits at j/target and is interpolated between input
    samples floor(j*r/target) and the next one; j runs while
    j/target <= (N-1)/r. Each input frame is sent only to the output frames
    that read it, in the precision that it has, so every output frame is
    rebuilt from a few neighbouring input frames.
    """
    rates = recordings.where(F.col("sample_rate") != target).select(
        "audio_id", F.col("sample_rate").cast("bigint").alias("r")
    )
    lengths = mono.groupBy("audio_id").agg(F.sum(F.size("samples")).cast("bigint").alias("N"))
    info = rates.join(lengths, "audio_id").withColumn(
        "jmax", F.floor((F.col("N") - 1) * target / F.col("r")).cast("bigint")
    )
    src = join_recordings(mono, info)
    k_lo = F.col("frame_no") * FRAME
    k_hi = k_lo + F.size("samples") - 1
    last_out = F.floor(F.col("jmax") / FRAME)
    f_lo = F.greatest(F.floor((k_lo - 1) * target / F.col("r") / FRAME), F.lit(0))
    f_hi = F.least(F.floor((k_hi + 1) * target / F.col("r") / FRAME), last_out)
    spread = src.where(f_lo <= f_hi).select(
        "audio_id", "r", "jmax",
        F.explode(F.sequence(f_lo, f_hi)).alias("f"),
        F.struct("frame_no", "samples").alias("x"),
    )
    grouped = spread.groupBy("audio_id", "f").agg(
        F.first("r").alias("r"),
        F.first("jmax").alias("jmax"),
        F.sort_array(F.array_distinct(F.collect_list("x"))).alias("xs"),
    )
    base = F.col("xs")[0]["frame_no"] * FRAME
    flat = F.flatten(F.transform("xs", lambda x: x["samples"])).cast("array<double>")
    js = F.sequence(F.col("f") * FRAME, F.least(F.col("f") * FRAME + FRAME - 1, F.col("jmax")))

    def value(j: Column) -> Column:
        num = j * F.col("r")
        k0 = F.floor(num / target)
        rem = num - k0 * target
        a = F.get(F.col("_flat"), (k0 - F.col("_base")).cast("int"))
        b = F.get(F.col("_flat"), (k0 + 1 - F.col("_base")).cast("int"))
        return F.when(rem == 0, a).otherwise(a + (b - a) * (rem / F.lit(float(target))))

    return (
        grouped.withColumn("_flat", flat)
        .withColumn("_base", base)
        .select(
            "audio_id",
            F.col("f").cast("bigint").alias("frame_no"),
            F.transform(js, value).cast("array<double>").alias("samples"),
        )
    )


def mono_16k(frames: DataFrame, recordings: DataFrame, target: int = TARGET_RATE) -> DataFrame:
    """Every recording with frames as mono frames at ``target`` Hz."""
    return at_rate(mono_mixdown(frames), recordings, target)


def at_rate(mono: DataFrame, recordings: DataFrame, target: int = TARGET_RATE) -> DataFrame:
    """Mono frames of all known recordings at ``target`` Hz: kept as they are
    at that rate already, resampled at any other."""
    kept = join_recordings(mono, recordings.where(F.col("sample_rate") == target).select("audio_id"), "left_semi")
    other = join_recordings(mono, recordings.where(F.col("sample_rate") != target).select("audio_id"), "left_semi")
    kept = kept.withColumn("samples", F.col("samples").cast("array<double>"))
    return kept.unionByName(resample_fixed_rate(other, recordings, target))


# --- speech activity and segments -------------------------------------------


def frame_energy(mono: DataFrame, threshold: float = ENERGY_THRESHOLD) -> DataFrame:
    """RMS level of every mono frame and whether it reaches ``threshold``."""
    n = F.size("samples")
    sq = F.aggregate("samples", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double"))
    rms = F.sqrt(sq / n)
    return mono.select(
        "audio_id", "frame_no", n.cast("int").alias("n"), rms.alias("rms")
    ).withColumn("active", F.col("rms") >= threshold)


def _blocks_window(*order: str) -> Window:
    """Window over per-block summary rows of one recording (one row per block
    that has boundaries, so a long recording gives few rows)."""
    return Window.partitionBy("audio_id").orderBy(*order)


def speech_runs(energy: DataFrame, block: int = RUN_BLOCK_FRAMES) -> DataFrame:
    """Maximal runs of consecutive active frames: ``(audio_id, first, last, n_last)``.

    A frame starts a run when the frame before it is not active and ends one
    when the frame after it is not; both facts come from one aggregation of
    each active frame with its two neighbours' keys, no window. The
    boundaries (two rows per run) are written to the checkpoint folder once,
    as several branches read them. Starts are paired with ends in two levels
    so no task holds all boundaries of a long
    recording: inside each block of ``block`` frames by ``lead``, and a start
    whose run ends in a later block takes the first end of the nearest later
    block that has one, found over one summary row per block.
    """
    act = energy.where("active").select("audio_id", "frame_no", "n")
    marks = act.select(
        "audio_id",
        F.explode(
            F.array(
                F.struct(F.col("frame_no").alias("f"), F.lit(0).alias("kind"), F.col("n").alias("n")),
                F.struct((F.col("frame_no") + 1).alias("f"), F.lit(1).alias("kind"), F.lit(None).cast("int").alias("n")),
                F.struct((F.col("frame_no") - 1).alias("f"), F.lit(2).alias("kind"), F.lit(None).cast("int").alias("n")),
            )
        ).alias("m"),
    ).select("audio_id", "m.*")
    flags = marks.groupBy("audio_id", "f").agg(
        F.max(F.col("kind") == 0).alias("is_self"),
        F.max(F.col("kind") == 1).alias("has_prev"),
        F.max(F.col("kind") == 2).alias("has_next"),
        F.max("n").alias("n"),
    )
    edge = F.filter(
        F.array(
            F.when(~F.col("has_prev"), F.struct(F.lit(0).alias("kind"), F.col("n"))),
            F.when(~F.col("has_next"), F.struct(F.lit(1).alias("kind"), F.col("n"))),
        ),
        lambda e: e.isNotNull(),
    )
    # Boundaries are a small table (two rows per run) read by several
    # branches below; written once so the frames are shuffled only once.
    bounds = materialize(
        flags.where("is_self")
        .select("audio_id", "f", F.explode(edge).alias("e"))
        .select("audio_id", "f", "e.kind", "e.n", F.floor(F.col("f") / block).alias("blk"))
    )
    inside = Window.partitionBy("audio_id", "blk").orderBy("f", "kind")
    paired = bounds.withColumn("last", F.lead("f").over(inside)).withColumn(
        "n_last", F.lead("n").over(inside)
    ).where("kind = 0")
    first_end = bounds.groupBy("audio_id", "blk").agg(
        F.min(F.when(F.col("kind") == 1, F.struct("f", "n"))).alias("fe")
    )
    later = _blocks_window("blk").rowsBetween(1, Window.unboundedFollowing)
    carry = first_end.select(
        "audio_id", "blk", F.first("fe", ignorenulls=True).over(later).alias("next_end")
    )
    closed = paired.where(F.col("last").isNotNull())
    opened = paired.where(F.col("last").isNull()).join(carry, ["audio_id", "blk"]).select(
        "audio_id", "f", F.col("next_end.f").alias("last"), F.col("next_end.n").alias("n_last")
    )
    return closed.select("audio_id", "f", "last", "n_last").unionByName(opened).select(
        "audio_id", F.col("f").alias("first"), "last", "n_last"
    )


def speech_segments(
    energy: DataFrame,
    min_speech: int = MIN_SPEECH_FRAMES,
    min_gap: int = MIN_GAP_SAMPLES,
    block: int = RUN_BLOCK_FRAMES,
) -> DataFrame:
    """Numbered half-open speech segments ``[start, end)`` in samples.

    Runs shorter than ``min_speech`` frames are dropped first; kept runs
    closer than ``min_gap`` samples are then merged, transitively. The merge
    is a running count of "starts a new segment" flags, computed in two
    levels like the runs: inside blocks of ``block`` frames, with the previous
    block's last end and the count of earlier blocks carried over one summary
    row per block. Segments are then ``min(start), max(end)`` per number, an
    aggregation that combines partially even when one segment is long.
    """
    runs = speech_runs(energy, block).where(F.col("last") - F.col("first") + 1 >= min_speech)
    runs = runs.select(
        "audio_id",
        (F.col("first") * FRAME).alias("start"),
        (F.col("last") * FRAME + F.col("n_last")).alias("end"),
        F.floor(F.col("first") / block).alias("blk"),
    )
    per_block = runs.groupBy("audio_id", "blk").agg(F.max("end").alias("last_end"))
    before = per_block.select(
        "audio_id", "blk", F.lag("last_end").over(_blocks_window("blk")).alias("prev_block_end")
    )
    inside = Window.partitionBy("audio_id", "blk").orderBy("start")
    prev = F.coalesce(F.lag("end").over(inside), F.col("prev_block_end"))
    gap = F.col("start") - prev
    flagged = runs.join(before, ["audio_id", "blk"]).withColumn(
        "_new", F.when(prev.isNull() | (gap >= min_gap), 1).otherwise(0)
    )
    counted = flagged.withColumn(
        "_in", F.sum("_new").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    totals = flagged.groupBy("audio_id", "blk").agg(F.sum("_new").alias("_tot"))
    earlier = _blocks_window("blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "audio_id", "blk", F.coalesce(F.sum("_tot").over(earlier), F.lit(0)).alias("_off")
    )
    grouped = counted.join(offsets, ["audio_id", "blk"]).withColumn(
        "_grp", F.col("_off") + F.col("_in")
    )
    return grouped.groupBy("audio_id", "_grp").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    ).select(
        "audio_id",
        (F.col("_grp") - 1).cast("bigint").alias("seg_no"),
        F.col("start").cast("bigint").alias("start"),
        F.col("end").cast("bigint").alias("end"),
    )


def segments_from_frames(frames: DataFrame) -> DataFrame:
    return speech_segments(frame_energy(mono_mixdown(frames)))


def pad_segments(segments: DataFrame, lengths: DataFrame, pad: int = MIN_GAP_SAMPLES) -> DataFrame:
    """Segments grown by ``pad`` samples at both ends.

    They stay inside the recording (``lengths``: ``audio_id``, ``n_samples``)
    and never grow beyond the middle of the gap to a neighbour, so they stay
    apart. Neighbours are found by their number, not by a sort.
    """
    other = lambda step, column, name: segments.select("audio_id", (F.col("seg_no") + step).alias("seg_no"), F.col(column).alias(name))
    near = segments.join(other(1, "end", "before"), ["audio_id", "seg_no"], "left").join(other(-1, "start", "after"), ["audio_id", "seg_no"], "left")
    middle = lambda a, b: F.floor((F.col(a) + F.col(b)) / 2)
    return near.join(lengths, "audio_id").select(
        "audio_id", "seg_no",
        F.greatest(F.col("start") - pad, F.coalesce(middle("before", "start"), F.lit(0))).cast("long").alias("start"),
        F.least(F.col("end") + pad, F.coalesce(middle("end", "after"), F.col("n_samples"))).cast("long").alias("end"),
    )


# --- chunks -------------------------------------------------------------------


def chunk_names(segments: DataFrame, recordings: DataFrame) -> DataFrame:
    """Folder (stem of the source file, or the audio id) and chunk file name."""
    rec = recordings.select("audio_id", "path")
    folder = F.coalesce(stem(base_name(F.col("path"))), F.col("audio_id").cast("string"))
    return segments.join(rec, "audio_id", "left").select(
        "audio_id",
        "seg_no",
        folder.alias("folder"),
        chunk_file_name(F.col("seg_no"), F.col("start"), F.col("end")).alias("name"),
    )


def segment_slice(segments: DataFrame, frames: DataFrame, channel: int = 0) -> DataFrame:
    """Samples ``[start, end)`` of one channel for every segment."""
    return slice_mono(segments, channel_select(frames, channel), segment_frames)


def segment_frames(segments: DataFrame, frames: DataFrame) -> DataFrame:
    """Every segment with the frames it covers, found by their numbers."""
    numbers = F.sequence(F.floor(F.col("start") / FRAME), F.floor((F.col("end") - 1) / FRAME))
    cover = segments.select("audio_id", "seg_no", "start", "end", F.explode(numbers).alias("frame_no"))
    return cover.join(frames, ["audio_id", "frame_no"])


def stored_segment_frames(segments: DataFrame, frames: DataFrame, block: int = LOOKUP_BLOCK_FRAMES) -> DataFrame:
    """As ``segment_frames``, for segments and frames that are read from tables.

    Segments are repeated for each block of ``block`` frames that they touch, not
    for each frame. They so stay a small table, which Spark can send to the
    frames instead of shuffling all samples.
    """
    first, last = F.floor(F.col("start") / FRAME), F.floor((F.col("end") - 1) / FRAME)
    cover = segments.select("audio_id", "seg_no", "start", "end", F.explode(F.sequence(F.floor(first / block), F.floor(last / block))).alias("_block"))
    numbered = frames.withColumn("_block", F.floor(F.col("frame_no") / block))
    return numbered.join(cover, ["audio_id", "_block"]).where(F.col("frame_no").between(first, last)).drop("_block")


def incomplete_recordings(segments: DataFrame, frames: DataFrame, channel: int = 0) -> DataFrame:
    """Ids of recordings that lack some of their segments' samples. Only the
    lengths of frames are compared."""
    lengths = frames.where(F.col("channel") == channel).select("audio_id", "frame_no", F.size("samples").alias("len")).dropDuplicates(["audio_id", "frame_no"])
    at = F.col("frame_no") * FRAME
    held = F.least(F.col("end"), at + F.col("len")) - F.greatest(F.col("start"), at)
    found = segment_frames(segments, lengths).groupBy("audio_id", "seg_no").agg(F.sum(F.greatest(held, F.lit(0))).alias("held"))
    short = segments.join(found, ["audio_id", "seg_no"], "left").where(F.coalesce("held", F.lit(0)) < F.col("end") - F.col("start"))
    return short.select("audio_id").distinct()


def slice_mono(segments: DataFrame, mono: DataFrame, find: Callable = stored_segment_frames) -> DataFrame:
    """Samples ``[start, end)`` of mono frames for every segment.

    ``find`` joins each segment to the frames it covers, by an equi-join on
    frames or blocks of them; these are then trimmed and reassembled in frame
    order.
    """
    joined = find(segments, mono)
    off = F.col("frame_no") * FRAME
    lo = F.greatest(F.col("start") - off, F.lit(0))
    hi = F.least(F.col("end") - off, F.size("samples"))
    parts = joined.select(
        "audio_id", "seg_no", "start", "end",
        F.struct("frame_no", F.slice("samples", lo + 1, hi - lo).alias("part")).alias("x"),
    )
    grouped = parts.groupBy("audio_id", "seg_no").agg(
        F.first("start").alias("start"),
        F.first("end").alias("end"),
        F.collect_list("x").alias("xs"),
    )
    return grouped.select(
        "audio_id",
        "seg_no",
        "start",
        "end",
        (F.col("end") - F.col("start")).cast("bigint").alias("n"),
        _ordered_concat(F.col("xs"), "frame_no", "part").alias("samples"),
    )


def chunk_duration_gate(
    segments: DataFrame, recordings: DataFrame, low: float = 1.0, high: float = 30.0
) -> DataFrame:
    """Chunks with low <= (end - start) / sample_rate < high seconds.

    The length needs only the segment bounds, so the samples are not cut.
    """
    secs = (F.col("end") - F.col("start")) / F.col("sample_rate")
    rows = segments.join(recordings.select("audio_id", "sample_rate"), "audio_id").select(
        "audio_id", "seg_no", secs.cast("double").alias("seconds")
    )
    return rows.where((F.col("seconds") >= low) & (F.col("seconds") < high))


def prompt_samples(frames: DataFrame, audio_id: int = PROMPT_AUDIO_ID, n_frames: int = PROMPT_FRAMES) -> DataFrame:
    """One row ``(prompt array<float>)``: the first frames of the prompt recording."""
    head = channel_select(
        frames.where((F.col("audio_id") == audio_id) & (F.col("frame_no") < n_frames) & (F.col("frame_no") >= 0))
    )
    return head.agg(
        _ordered_concat(F.collect_list(F.struct("frame_no", "samples")), "frame_no", "samples").alias("prompt")
    ).where(F.size("prompt") > 0)


def prompt_prefix_concat(chunks: DataFrame, prompt: DataFrame, silence: int = SILENCE_SAMPLES) -> DataFrame:
    """Prompt, then ``silence`` zeros, then the chunk's samples.

    The prompt is a single row of fixed size, shipped to every task by a
    broadcast join on a constant key.
    """
    p = prompt.withColumn("_k", F.lit(0))
    joined = chunks.withColumn("_k", F.lit(0)).join(F.broadcast(p), "_k")
    zeros = F.array_repeat(F.lit(0.0).cast("float"), silence)
    samples = F.concat("prompt", zeros, "samples")
    return joined.select("audio_id", "seg_no", F.size(samples).cast("bigint").alias("n"), samples.alias("samples"))


def pad_to_batch(slices: DataFrame, n: int = 8) -> DataFrame:
    """Chunks in batches of ``n`` by (audio_id, seg_no), zero-padded per batch.

    Ranks and batch maxima are computed on the keys and lengths only; the
    sample arrays are joined back once, by key.
    """
    from parlance.operators.batches import fixed_size_batches

    keys = slices.select("audio_id", "seg_no", F.col("n").alias("len"))
    batched = fixed_size_batches(keys, ["audio_id", "seg_no"], n)
    widest = batched.groupBy("batch_id").agg(F.max("len").cast("bigint").alias("padded_len"))
    plan = batched.join(widest, "batch_id").select("audio_id", "seg_no", "batch_id", "padded_len")
    rows = slices.join(plan, ["audio_id", "seg_no"])
    pad = F.array_repeat(F.lit(0.0).cast("float"), (F.col("padded_len") - F.size("samples")).cast("int"))
    return rows.select(
        "audio_id", "seg_no", "batch_id", "padded_len", F.concat("samples", pad).alias("samples")
    )
