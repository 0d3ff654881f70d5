"""Model hosts: results equal the same rule in plain Spark, failures stay local."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlance.operators import inference as host
from parlance.operators import signal as sig
from parlance.operators.baseline_models import LoudSampleCounter, MovingAverageSeparator
from parlance.plans import inference
from parlance.sources.tables import read_table

from .conftest import data_root


def test_enhance_equals_builtin_peak_normalisation(spark):
    root = data_root("sf0.01")
    got = inference.enhance_map(spark, root)
    frames = read_table(spark, root, "frames")
    slices = sig.segment_slice(sig.segments_from_frames(frames), frames)
    # The peak is computed once per chunk and joined back, so it is not
    # re-evaluated for every sample inside the lambda.
    peaks = slices.select(
        "audio_id", "seg_no", F.array_max(F.transform("samples", lambda x: F.abs(x))).alias("peak")
    )
    expected = slices.join(peaks, ["audio_id", "seg_no"]).select(
        "audio_id", "seg_no",
        F.when(F.col("peak") > 0, F.transform("samples", lambda x: x / F.col("peak")))
        .otherwise(F.col("samples")).alias("want"),
    )
    rows = got.join(expected, ["audio_id", "seg_no"], "full").collect()
    assert rows and len(rows) == slices.count()
    for r in rows:
        assert r["error"] is None
        assert np.allclose(r["samples"], r["want"], atol=1e-6)


class FailsOnLong:
    """Enhancer that raises on waveforms longer than a limit (made up for the test)."""

    def __init__(self, limit):
        self.limit = limit

    def __call__(self, wave):
        if len(wave) > self.limit:
            raise ValueError("too long")
        return wave * 2


def test_enhance_row_errors_are_quarantined(spark):
    root = data_root("odd")
    frames = read_table(spark, root, "frames")
    slices = sig.segment_slice(sig.segments_from_frames(frames), frames)
    lengths = sorted(r[0] for r in slices.select("n").collect())
    limit = lengths[len(lengths) // 2]
    out = host.map_waveforms(slices, ["audio_id", "seg_no"], "fails", lambda: FailsOnLong(limit))
    res = out.join(slices.select("audio_id", "seg_no", "n"), ["audio_id", "seg_no"]).collect()
    assert len(res) == len(lengths)
    for r in res:
        if r["n"] > limit:
            assert r["error"] == "too long" and r["samples"] is None
        else:
            assert r["error"] is None and len(r["samples"]) == r["n"]


class PeakMemory:
    """Enhancer whose first sample is the most memory, in MB, that its worker has
    taken since the model was loaded (made up for the test)."""

    def __init__(self):
        with open("/proc/self/clear_refs", "w") as reset:
            reset.write("5")
        self.before = self.peak()

    def peak(self):
        with open("/proc/self/status") as status:
            return next(int(line.split()[1]) for line in status if line.startswith("VmHWM")) / 1024

    def __call__(self, wave):
        return np.append(np.float32(self.peak() - self.before), wave[1:])


def test_enhancer_hands_on_each_result_before_the_next(spark):
    waves = spark.range(0, 4_000, 1, 1).select("id", F.transform(F.sequence(F.lit(1), F.lit(20_000)), lambda x: (x + F.col("id")).cast("float")).alias("samples"))
    out = host.map_waveforms(waves, ["id"], "memory", PeakMemory)
    found = out.agg(F.count("samples").alias("n"), F.max(F.col("samples")[0]).alias("mb")).first()
    # 320 MB pass through one worker, 64 MB at a time.
    assert found.n == 4_000
    assert found.mb < 200


def test_waveforms_with_gaps_keep_their_keys(spark):
    given = [(1, None, [1.0, None]), (None, "b", None), (3, "c", []), (3, "c", [2.0, -4.0])]
    rows = spark.createDataFrame(given, "id long, name string, samples array<double>").coalesce(1)
    found = [tuple(r) for r in host.map_waveforms(rows, ["name", "id"], "double", lambda: lambda wave: wave * 2 if len(wave) else 1 / 0).collect()]
    assert [f[:2] for f in found] == [(None, 1), ("b", None), ("c", 3), ("c", 3)]
    assert found[0][2][0] == 2 and np.isnan(found[0][2][1]) and found[3][2:] == ([4.0, -8.0], None)
    assert [f[2] for f in found[1:3]] == [None, None] and found[1][3] and found[2][3] == "division by zero"


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_stems_add_up_to_the_input(spark, dataset):
    root = data_root(dataset)
    mono = sig.mono_mixdown(read_table(spark, root, "frames"))
    stems = host.separate_blocks(mono, "sep", MovingAverageSeparator, 7)
    wide = stems.groupBy("audio_id", "frame_no").pivot("stem", ["background", "vocals"]).agg(
        F.first("samples")
    )
    rows = wide.join(mono, ["audio_id", "frame_no"], "full").collect()
    assert len(rows) == mono.count()
    for r in rows:
        total = np.asarray(r["background"], dtype=np.float64) + np.asarray(r["vocals"], dtype=np.float64)
        assert np.allclose(total, r["samples"], atol=1e-5)


def test_block_length_does_not_change_vocals(spark):
    mono = sig.mono_mixdown(read_table(spark, data_root("sf0.01"), "frames")).checkpoint()

    def vocals(block):
        rows = host.separate_blocks(mono, "sep", MovingAverageSeparator, block, ("vocals",)).collect()
        assert {r["stem"] for r in rows} == {"vocals"}
        assert len(rows) == mono.count()
        return {(r["audio_id"], r["frame_no"]): r["samples"] for r in rows}

    whole = vocals(1_000_000)
    for block in (4, 150):
        got = vocals(block)
        assert got.keys() == whole.keys()
        assert all(np.allclose(got[k], whole[k], atol=1e-7) for k in whole)


class FailsOnRecording:
    """Separator that raises inside one recording (made up for the test)."""

    def __init__(self, bad_value):
        self.bad_value = bad_value

    def __call__(self, wave):
        if np.any(wave == self.bad_value):
            raise RuntimeError("cannot separate")
        return MovingAverageSeparator()(wave)


def test_failing_recording_yields_nothing(spark):
    root = data_root("sf0.01")
    mono = sig.mono_mixdown(read_table(spark, root, "frames"))
    ids = sorted(r[0] for r in mono.select("audio_id").distinct().collect())
    last = mono.where(F.col("audio_id") == ids[len(ids) // 2]).orderBy(F.desc("frame_no")).first()
    marker = float(np.float32(last["samples"][-1]))
    stems = host.separate_blocks(mono, "sep-bad", lambda: FailsOnRecording(marker), 4)
    vocals, failed = inference.vocals_from_stems(stems)
    as_float = F.transform("samples", lambda x: x.cast("float"))
    holding = {
        r[0] for r in mono.where(F.array_contains(as_float, F.lit(marker).cast("float")))
        .select("audio_id").distinct().collect()
    }
    assert ids[len(ids) // 2] in holding
    assert {r[0] for r in failed.collect()} == holding
    assert vocals.join(failed, "audio_id").count() == 0
    assert vocals.count() == mono.join(failed, "audio_id", "left_anti").count()


class CountingRecogniser(LoudSampleCounter):
    """Writes one marker file per load and one per call (test only)."""

    def __init__(self, folder, bad_keys=()):
        super().__init__()
        self.folder, self.bad = folder, set(bad_keys)
        open(os.path.join(folder, f"load-{os.getpid()}-{id(self)}"), "w").close()

    def __call__(self, batch):
        handle, _ = tempfile.mkstemp(prefix=f"call-{len(batch)}-", dir=self.folder)
        os.close(handle)
        if any(key in self.bad for key in zip(batch["audio_id"], batch["seg_no"])):
            raise ValueError("cannot read")
        return super().__call__(batch).iloc[: len(batch)]


@pytest.mark.parametrize("n", [1, 4, 64])
def test_recogniser_calls_are_bounded_and_errors_stay_on_their_rows(spark, n):
    frames = read_table(spark, data_root("sf0.01"), "frames")
    slices = sig.segment_slice(sig.segments_from_frames(frames), frames).checkpoint()

    def outcome(wave):
        try:
            return LoudSampleCounter().text(wave), None
        except ValueError as error:
            return None, str(error)

    expected = {(r.audio_id, r.seg_no): outcome(r.samples) for r in slices.collect()}
    bad = {min(expected), max(expected)}
    folder = tempfile.mkdtemp(prefix="calls-")
    out = host.recognise(
        slices.coalesce(2), ["audio_id", "seg_no"], ["samples"], f"counting-{n}",
        lambda: CountingRecogniser(folder, bad), T.StructType([T.StructField("text", T.StringType())]), n,
    )
    found = {(r.audio_id, r.seg_no): (r.text, r.error) for r in out.collect()}
    assert found == {k: (None, "cannot read") if k in bad else result for k, result in expected.items()}
    marks = [name.split("-") for name in os.listdir(folder)]
    loads = [m[1] for m in marks if m[0] == "load"]
    assert len(loads) == len(set(loads))
    assert max(int(m[1]) for m in marks if m[0] == "call") <= n
