"""Hosting user models on Spark: separation, enhancement and recognition.

A model is a user object made by a factory (a picklable callable without
arguments). The factory runs at most once per Python worker process: the
loaded model is kept in this module, which Spark's reused Python workers keep
alive across tasks, so weights are not reloaded per task or per batch.

Four shapes, all Arrow-batched (no row-at-a-time Python UDF):

* ``map_waveforms``: one waveform in, one waveform out, same key
  (``mapInArrow``). Each result is handed on before the next is made, so a worker
  holds one of them at a time.
* ``separate_blocks``: recordings cut into fixed blocks of frames, each block
  separated into stems and split back into frames (``applyInPandas`` over
  ``(audio_id, part)``). A part is a few neighbouring blocks whatever the
  recording's length, so a recording holding a large share of all frames
  spreads over many tasks.
* ``score_frames``: a speech score for each frame, from a scorer that remembers
  earlier audio (``applyInPandas`` over blocks that start with audio to warm up).
* ``recognise``: up to ``n`` rows in one model call, at most as many rows out,
  keyed (``mapInPandas``). Calls are cut from the rows of a partition as they
  stream by, so audio is neither sorted nor shuffled for them.

A failing row never stops the job: it comes out with a non-null ``error``
and no result. When a whole batch fails, its rows are retried one by one so
only the rows that fail themselves are set aside.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlance.operators.signal import mono_mixdown

# Frames of neighbouring audio on each side of a separated block (10,000 samples).
MARGIN_FRAMES = 25
# Separated blocks that are shuffled together, with one margin around all of them.
BLOCKS_TOGETHER = 8

_LOADED: dict[str, Any] = {}


def model_key(name: str, factory: Callable[[], Any]) -> str:
    """Cache key of a model: its name and a digest of the pickled factory, so
    two factories under one name (other weights, other folder) never share a
    cached model. Computed once where the plan is built."""
    digest = hashlib.sha1(cloudpickle.dumps(factory)).hexdigest()[:16]
    return f"{name}:{digest}"


def loaded(key: str, factory: Callable[[], Any]) -> Any:
    """The model under ``key`` in this worker process, made by ``factory`` once."""
    model = _LOADED.get(key)
    if model is None:
        model = factory()
        _LOADED[key] = model
    return model


def _error(exc: BaseException) -> str:
    """The error's text, or its kind if it has none."""
    return str(exc) or type(exc).__name__


def _fields(df: DataFrame, names: list[str]) -> list[T.StructField]:
    by_name = {f.name: f for f in df.schema.fields}
    return [by_name[n] for n in names]


# --- one waveform in, one out --------------------------------------------------


def map_waveforms(
    rows: DataFrame,
    keys: list[str],
    model_name: str,
    factory: Callable[[], Callable[[np.ndarray], np.ndarray]],
    samples: str = "samples",
) -> DataFrame:
    """Apply a waveform -> waveform model to every row.

    Output: ``keys``, ``samples`` (array<float>, null on error), ``error``.
    """
    schema = T.StructType(
        _fields(rows, keys)
        + [T.StructField(samples, T.ArrayType(T.FloatType())), T.StructField("error", T.StringType())]
    )

    key = model_key(model_name, factory)

    def enhanced(wave: pa.ListScalar) -> tuple[np.ndarray | None, str | None]:
        try:
            given = wave.values.to_numpy(zero_copy_only=False) if wave.is_valid else None
            return np.asarray(loaded(key, factory)(np.array(given, dtype=np.float32)), dtype=np.float32).reshape(-1), None
        except Exception as exc:
            return None, _error(exc)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded(key, factory)
        for batch in batches:
            for at, wave in enumerate(batch.column(samples)):
                out, error = enhanced(wave)
                ends = pa.array([0, 0 if out is None else len(out)], pa.int32())
                found = pa.ListArray.from_arrays(ends, pa.array([] if out is None else out, pa.float32()), mask=pa.array([out is None]))
                row = batch.select(keys).slice(at, 1)
                yield pa.RecordBatch.from_arrays([*row.columns, found, pa.array([error], pa.string())], names=schema.names)

    return rows.select(*keys, samples).mapInArrow(run, schema)


# --- separation over blocks of frames ----------------------------------------


def separate_blocks(
    frames: DataFrame,
    model_name: str,
    factory: Callable[[], Callable[[np.ndarray], dict[str, np.ndarray]]],
    block_frames: int,
    stems: tuple[str, ...] = ("background", "vocals"),
    margin_frames: int = MARGIN_FRAMES,
) -> DataFrame:
    """Separate mono frames ``(audio_id, frame_no, samples)`` into stems.

    Frames with a ``channel`` are mixed to mono first. That happens where their
    block is separated, so all samples are shuffled once.

    Frames are divided into blocks of ``block_frames`` consecutive frames,
    each with the ``margin_frames`` frames before and after it. Neighbouring
    blocks are shuffled in groups of ``BLOCKS_TOGETHER``, so that few frames are
    sent twice for the margins; the model is called for each block. It gets
    these samples in time order and returns one array of the same length per
    stem, of which the block's own frames are kept. With a margin as long as
    the audio that the model looks at around a sample, the result does not
    depend on the block length. Output: one row per (audio_id, frame_no, stem)
    with the stem's samples cut back to the frame's length, or, for a block
    that failed, one row per frame with ``error`` set and no samples. Only the
    named ``stems`` are returned.
    """
    schema = T.StructType(
        [
            T.StructField("audio_id", T.LongType()),
            T.StructField("frame_no", T.LongType()),
            T.StructField("stem", T.StringType()),
            T.StructField("samples", T.ArrayType(T.FloatType())),
            T.StructField("error", T.StringType()),
        ]
    )

    key = model_key(model_name, factory)

    def separated(block: pd.DataFrame, own: np.ndarray) -> pd.DataFrame:
        lengths = [len(s) for s in block["samples"]]
        kept = block[own]
        try:
            model = loaded(key, factory)
            wave = np.concatenate([np.asarray(s, dtype=np.float32) for s in block["samples"]])
            out = model(wave)
            cuts = np.cumsum(lengths)[:-1]
            rows = []
            for stem in stems:
                parts = np.split(np.asarray(out[stem], dtype=np.float32), cuts)
                if sum(len(p) for p in parts) != len(wave):
                    raise ValueError(f"stem {stem} has {sum(len(p) for p in parts)} samples, expected {len(wave)}")
                rows.append(pd.DataFrame({
                    "audio_id": kept["audio_id"].to_numpy(),
                    "frame_no": kept["frame_no"].to_numpy(),
                    "stem": stem,
                    "samples": [part for part, inside in zip(parts, own) if inside],
                    "error": None,
                }))
            return pd.concat(rows, ignore_index=True)
        except Exception as exc:
            return pd.DataFrame({
                "audio_id": kept["audio_id"].to_numpy(),
                "frame_no": kept["frame_no"].to_numpy(),
                "stem": None,
                "samples": None,
                "error": _error(exc),
            })

    group_frames = block_frames * BLOCKS_TOGETHER

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("frame_no")
        at = group["frame_no"].to_numpy()
        found = [pd.DataFrame(columns=schema.names)]  # all there is behind the recording's end
        for block in np.unique(at[at // group_frames == group["part"].to_numpy()] // block_frames):
            near = (at >= block * block_frames - margin_frames) & (at < (block + 1) * block_frames + margin_frames)
            found.append(separated(group[near], at[near] // block_frames == block))
        return pd.concat(found[1:] or found, ignore_index=True)

    first = F.greatest(F.floor((F.col("frame_no") - margin_frames) / group_frames), F.lit(0))
    last = F.floor((F.col("frame_no") + margin_frames) / group_frames)
    groups = frames.withColumn("part", F.explode(F.sequence(first, last)))
    if "channel" in frames.columns:
        groups = mono_mixdown(groups.repartition("audio_id", "part"), "part")
    groups = groups.select("audio_id", "frame_no", F.col("samples").cast("array<float>").alias("samples"), "part")
    return groups.groupBy("audio_id", "part").applyInPandas(run, schema)


# --- speech scores that depend on earlier audio ----------------------------------


def score_frames(
    mono: DataFrame,
    model_name: str,
    factory: Callable[[], Callable[[list[np.ndarray]], list[float]]],
    block_frames: int = 1500,
    warm_up_frames: int = 250,
) -> DataFrame:
    """Speech score of every mono frame: ``audio_id``, ``frame_no``, ``n``
    (samples) and ``score``.

    The scorer gets frames in time order and returns a score for each. It may
    remember what it heard before: every block of ``block_frames`` frames starts
    with the ``warm_up_frames`` before it, whose scores are dropped. With a
    warm-up as long as the scorer's memory, results do not depend on how a
    recording is divided, and a recording of any length spreads over tasks.
    """
    key = model_key(model_name, factory)

    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("frame_no")
        scores = loaded(key, factory)(list(block["samples"]))
        own = (block["frame_no"] // block_frames == block["block"]).to_numpy()
        return pd.DataFrame({
            "audio_id": block["audio_id"], "frame_no": block["frame_no"], "n": [len(s) for s in block["samples"]], "score": scores,
        })[own]

    first, last = F.floor(F.col("frame_no") / block_frames), F.floor((F.col("frame_no") + warm_up_frames) / block_frames)
    blocks = mono.select("audio_id", "frame_no", "samples", F.explode(F.sequence(first, last)).alias("block"))
    return blocks.groupBy("audio_id", "block").applyInPandas(run, "audio_id long, frame_no long, n int, score double")


# --- recognition, several rows a call ------------------------------------------


def recognise(
    rows: DataFrame,
    keys: list[str],
    inputs: list[str],
    model_name: str,
    factory: Callable[[], Callable[[pd.DataFrame], pd.DataFrame]],
    outputs: T.StructType,
    n: int = 64,
) -> DataFrame:
    """Run a recogniser over all rows, at most ``n`` of them in one call.

    The model gets a pandas frame with ``keys`` and ``inputs`` and returns a
    frame with ``keys`` and the ``outputs`` fields, at most one row per input
    key; keys it leaves out produce nothing. Which rows share a call depends
    on how the rows lie and must not matter to the model. If a call fails, its
    rows are given to the model one by one. Output rows carry ``keys``, the
    outputs and ``error``.
    """
    out_names = [f.name for f in outputs.fields]
    schema = T.StructType(_fields(rows, keys) + list(outputs.fields) + [T.StructField("error", T.StringType())])
    cache = model_key(model_name, factory)

    def checked(call: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame(loaded(cache, factory)(call[[*keys, *inputs]].reset_index(drop=True)))
        got = pd.MultiIndex.from_frame(out[keys])
        if got.duplicated().any():
            raise ValueError("model returned a key twice")
        if not got.isin(pd.MultiIndex.from_frame(call[keys])).all():
            raise ValueError("model returned a key it was not given")
        return out[[*keys, *out_names]].assign(error=None)

    def results(call: pd.DataFrame) -> Iterator[pd.DataFrame]:
        try:
            yield checked(call)
        except Exception as exc:
            if len(call) == 1:
                yield call[keys].assign(**dict.fromkeys(out_names), error=_error(exc))
            else:
                for at in range(len(call)):
                    yield from results(call.iloc[[at]])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), n):
                yield from results(batch.iloc[first : first + n])

    return rows.select(*keys, *inputs).mapInPandas(run, schema)


def split_errors(results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows without error, quarantined rows)."""
    return results.where(F.col("error").isNull()), results.where(F.col("error").isNotNull())
