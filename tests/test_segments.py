"""Speech segments do not depend on the block size of the two-level scans.

Small blocks put run boundaries, open runs and merged gaps across block
edges, which the default block size rarely does on small tables.
"""

import re

import pytest

from parlance.operators import signal as sig
from parlance.sources.tables import read_table

from .conftest import data_root


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_block_size_does_not_change_segments(spark, dataset):
    energy = sig.frame_energy(sig.mono_mixdown(read_table(spark, data_root(dataset), "frames")))
    energy = energy.checkpoint(eager=True)
    want = sorted(tuple(r) for r in sig.speech_segments(energy).collect())
    assert want
    for block in (1, 3, 16):
        got = sorted(tuple(r) for r in sig.speech_segments(energy, block=block).collect())
        assert got == want, block


def test_no_shuffle_gathers_a_recording_in_one_task(spark):
    """Frames with samples never move by recording alone, also without broadcasts."""
    root = data_root("sf0.001")
    frames, recordings = (read_table(spark, root, name) for name in ("frames", "recordings"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (sig.flatten_estimate(frames), sig.mono_16k(frames, recordings)):
            plan = job._jdf.queryExecution().executedPlan().toString()
            lines = plan.split("\n")
            alone = [k for k, line in enumerate(lines) if re.search(r"Exchange hashpartitioning\(audio_id#\d+L?, \d+\)", line)]
            # what moves by recording alone are facts and partial sums, one row per recording and task
            assert all("partial_" in lines[k + 1] or "samples" not in lines[k + 1] for k in alone)
            assert "_part" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_runs_span_blocks(spark):
    rows = [(1, f, 400, 0.5, f not in (3, 4, 20)) for f in range(30)]
    energy = spark.createDataFrame(rows, "audio_id long, frame_no long, n int, rms double, active boolean")
    runs = sorted(tuple(r) for r in sig.speech_runs(energy, block=2).collect())
    assert runs == [(1, 0, 2, 400), (1, 5, 19, 400), (1, 21, 29, 400)]
