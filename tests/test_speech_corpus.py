"""Whole audio jobs on small invented recordings: results, reruns and stops."""

import os
import tempfile
from functools import partial

import numpy as np
import pytest

from parlance.operators import inference as host
from parlance.operators import signal as sig
from parlance.operators.baseline_models import LoudSampleCounter, MovingAverageSeparator, PeakNormaliser
from parlance.operators.stage_table import StageTable
from parlance.plans import inference, recognition, signal, speech_corpus
from parlance.session import materialize, output_dir
from parlance.sources.files import scan_files
from parlance.sources.tables import read_table
from tests import audio
from tests.compare import duck
from tests.conftest import data_root

SPEECH, PAUSE = 0.5, 0.001
BROKEN = audio.noise(5, (24_000, SPEECH))
BROKEN[50:60] = 1.2  # clipped samples, made up for these tests
LOST = audio.noise(6, (24_000, SPEECH))
LOST[17_000] = np.nan
WAVES = [
    (1, "a/one.mp3", 16_000, [audio.noise(1, (20_000, SPEECH), (4_000, PAUSE), (30_100, SPEECH))]),
    (2, "a/two.x.mp3", 8_000, [audio.noise(2, (3_000, PAUSE), (20_000, SPEECH), (2_000, PAUSE), (3_000, SPEECH))] * 2),
    (3, None, 48_000, [audio.noise(3, (90_000, SPEECH)), audio.noise(4, (90_000, SPEECH))]),
    (4, "a/broken.mp3", 16_000, [BROKEN]),
    (6, "a/silence.mp3", 16_000, [audio.noise(7, (20_000, PAUSE))]),
]


@pytest.fixture
def root(spark, tmp_path):
    listing = spark.createDataFrame([("vocals/two.x.mp3", 5)], "path string, length long")
    vocals = spark.createDataFrame([(1, "vocals/silence.mp3"), (2, "vocals/sub/one.mp3")], "file_id long, path string")
    outputs = [(1, "a/two.x.mp3", "asr-tagged", "<|en|> hi ", None), (2, "old.mp3", "asr-tagged", "<|zh|><|ko|>", None), (3, "a/one.mp3", "asr-large", None, [1])]
    outputs = spark.createDataFrame(outputs, "output_id long, audio_file string, model string, raw_text string, token_ids array<int>").selectExpr("*", "timestamp_ntz '2024-01-01 00:00:00' as written_at")
    return audio.write_recordings(spark, tmp_path, WAVES, media_files=listing, vocals_files=vocals, asr_outputs=outputs)


class Marked:
    """A model that leaves a file for every call with audio, and can be told to
    fail (made up for these tests)."""

    def __init__(self, model, folder, fail_on=None):
        self.model, self.folder, self.fail_on = model, folder, fail_on

    def __call__(self, given):
        samples = given["samples"].tolist() if hasattr(given, "columns") else [given]
        for one in samples:
            handle, _ = tempfile.mkstemp(dir=self.folder)
            os.close(handle)
            if self.fail_on is not None and np.any(np.isclose(one, self.fail_on, atol=1e-7)):
                raise ValueError("told to fail")
        return self.model(given)


def rows(table):
    return sorted(map(tuple, table.collect()), key=str)


def test_chunks_are_recognised_as_in_plain_python(spark, root):
    expected = []
    for i, path, rate, channels in WAVES:
        mono = audio.mono_16k(rate, channels)
        folder = os.path.splitext(os.path.basename(path))[0] if path else str(i)
        for k, (start, end) in enumerate(audio.segments(mono)):
            if 16_000 <= end - start < 480_000:
                text = None if i == 4 else str(np.count_nonzero(np.abs(mono[start:end]) >= 0.1))
                expected.append((i, k, f"{folder}/{k:03d}-{start}-{end}.mp3", text, "bad audio" if i == 4 else None))
    assert {e[0] for e in expected} == {1, 2, 3, 4}
    for n in (1, 64):
        assert rows(inference.batched_inference(spark, root, n=n)) == sorted(expected, key=str)


def test_listed_and_finished_vocals_are_not_made_again(spark, root):
    folder = tempfile.mkdtemp(prefix="calls-")
    marker = float(WAVES[2][3][0][0] / 2 + WAVES[2][3][1][0] / 2)
    job = lambda fail_on=None: inference.vocals_job(spark, root, partial(Marked, MovingAverageSeparator(), folder, fail_on), f"marked-{fail_on}")
    # One recording fails, and a stopped run left half of another one behind.
    table = StageTable(spark, output_dir(spark, "vocals", root), inference.VOCALS_COLUMNS, part="frame_no")
    half = [(1, 0, [9.0], "stopped run")]
    spark.createDataFrame(half, f"{inference.VOCALS_COLUMNS}, run string").write.mode("append").parquet(f"{table.path}/rows")
    assert {r.audio_id for r in job(marker).collect()} == {1, 4}
    vocals = job().collect()
    assert {r.audio_id for r in vocals} == {1, 3, 4}  # two and silence are listed
    for i, _, rate, channels in (WAVES[0], WAVES[2], WAVES[3]):
        mono = np.mean(np.array(channels, dtype=np.float64), axis=0).astype(np.float32)
        expected = audio.mono_16k(rate, [MovingAverageSeparator()(mono)["vocals"].astype(np.float32)])
        found = np.concatenate([r.samples for r in sorted(vocals, key=lambda r: r.frame_no) if r.audio_id == i])
        assert np.allclose(found, expected, atol=1e-6)
    calls = len(os.listdir(folder))
    assert rows(job()) == sorted(map(tuple, vocals), key=str) and len(os.listdir(folder)) == calls


def test_second_recognition_run_calls_the_model_on_failures_only(spark, root):
    folder = tempfile.mkdtemp(prefix="calls-")
    bad = float(WAVES[0][3][0][7])
    job = lambda fail_on=None: recognition.transcription_job(spark, root, partial(Marked, LoudSampleCounter(prefix="<|yue|>"), folder, fail_on), f"marked-{fail_on}")
    text = lambda k: str(np.count_nonzero(np.abs(audio.mono_16k(*WAVES[k][2:])) >= 0.1))
    saved = [("a/two.x.mp3", "en", "hi"), ("old.mp3", "ko", "")]
    first = [*saved, ("3", "yue", text(2)), ("a/silence.mp3", "yue", text(4))]
    assert rows(job(bad)) == sorted(first, key=str)
    failed = spark.read.parquet(output_dir(spark, "transcriptions_failed", root))
    assert rows(failed) == [("a/broken.mp3", "bad audio"), ("a/one.mp3", "told to fail")]
    calls = len(os.listdir(folder))
    assert rows(job()) == sorted([*first, ("a/one.mp3", "yue", text(0))], key=str)
    assert len(os.listdir(folder)) - calls in (2, 3, 4)  # the two failed files, perhaps first in one call
    calls = len(os.listdir(folder))
    job()
    assert len(os.listdir(folder)) - calls == 1  # the broken one


@pytest.mark.parametrize("stage", list(speech_corpus.STAGES))
def test_a_stop_in_any_stage_ends_like_one_clean_run(spark, root, tmp_path, monkeypatch, stage):
    frames, recordings = read_table(spark, root, "frames"), read_table(spark, root, "recordings")
    clean = speech_corpus.SpeechCorpus(spark, str(tmp_path / "clean"), frames, recordings)
    counts = clean.run()
    stopped = speech_corpus.SpeechCorpus(spark, str(tmp_path / "stopped"), frames, recordings)
    # The stage writes all of its rows, then stops before any recording counts as finished.
    with monkeypatch.context() as patched:
        patched.setattr(stopped.tables[stage], "add", lambda rows, todo, **counts: stopped.tables[stage].__class__.add(stopped.tables[stage], rows, todo.limit(0)) and 1 / 0)
        with pytest.raises(ZeroDivisionError):
            stopped.run()
    stopped.run()
    found = clean.tables["transcripts"].read()
    assert rows(found) == rows(stopped.tables["transcripts"].read())
    assert found.count() == counts["chunks"]["rows_out"] == found.select("audio_id", "seg_no").distinct().count()
    for name, c in counts.items():
        assert name == "chunks" or c["rows_in"] == c["rows_out"] + c.get("failed", 0) + c.get("skipped", 0)
    assert all(c["rows_out"] == 0 for c in stopped.run().values())


def test_model_errors_stay_with_their_chunks(spark, root, tmp_path):
    frames, recordings = read_table(spark, root, "frames"), read_table(spark, root, "recordings")

    class Fails:
        def __call__(self, wave):
            if len(wave) < 30_000:
                raise ValueError("too short")
            return PeakNormaliser()(wave)

    corpus = speech_corpus.SpeechCorpus(spark, str(tmp_path / "c"), frames, recordings, enhancer=Fails)
    counts = corpus.run()
    found = corpus.tables["transcripts"].read().collect()
    assert all((r.error == "too short") == (r.end - r.start < 30_000) and (r.text is None) == (r.error is not None) for r in found)
    assert counts["enhanced"]["failed"] == sum(r.error is not None for r in found) > 0
    assert counts["transcripts"]["rows_in"] == counts["enhanced"]["rows_out"] > 0


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_separation_shuffles_the_samples_once(spark, root):
    frames = read_table(spark, root, "frames")
    split = lambda given: host.separate_blocks(given, "separator", MovingAverageSeparator, 7, ("vocals",))
    mixed = split(frames)
    assert shuffles(mixed) == 1
    assert rows(mixed) == rows(split(sig.mono_mixdown(frames)))


def shuffled_bytes(df):
    """Size of all rows that the shuffles of ``df`` send."""
    df.collect()
    total, nodes = 0, [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        kind = node.getClass().getSimpleName()
        if kind == "ShuffleExchangeExec":
            total += node.metrics().apply("dataSize").value()
        inner = "executedPlan" if kind == "AdaptiveSparkPlanExec" else "plan" if kind.endswith("QueryStageExec") else None
        children = node.children()
        nodes += [getattr(node, inner)()] if inner else [children.apply(i) for i in range(children.size())]
    return total


def test_separated_blocks_share_their_margins(spark, root):
    frames = read_table(spark, root, "frames")
    stems = host.separate_blocks(frames, "separator", MovingAverageSeparator, 4, ("vocals",), margin_frames=2)
    once = shuffled_bytes(frames.repartition(8, "audio_id"))
    assert once < shuffled_bytes(stems) < 1.5 * once


def test_resampling_is_as_exact_for_single_precision(spark, root):
    recordings = read_table(spark, root, "recordings")
    other = recordings.where("sample_rate <> 16000").select("audio_id")
    mono = materialize(sig.channel_select(read_table(spark, root, "frames").join(other, "audio_id")))
    double = mono.selectExpr("audio_id", "frame_no", "cast(samples as array<double>) as samples")
    found = rows(sig.resample_fixed_rate(mono, recordings))
    assert {r[0] for r in found} == {2, 3}
    assert found == rows(sig.resample_fixed_rate(double, recordings))


def test_chunks_are_cut_from_stored_frames_with_one_shuffle(spark, root):
    mono = materialize(sig.mono_mixdown(read_table(spark, root, "frames")))
    segments = materialize(sig.speech_segments(sig.frame_energy(mono)))
    cut = sig.slice_mono(segments, mono)
    assert shuffles(cut) == 1
    assert 0 < cut.count() == segments.count()
    for block in (1, 3, 64):
        find = partial(sig.stored_segment_frames, block=block)
        assert rows(sig.slice_mono(segments, mono, find)) == rows(sig.slice_mono(segments, mono, sig.segment_frames))


def test_vocals_are_not_shuffled_to_leave_failures_out(spark, root):
    stems = materialize(host.separate_blocks(read_table(spark, root, "frames"), "separator", MovingAverageSeparator, 7, ("vocals",)))
    with_size = stems.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    stems.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")  # far below the size of the stems
    try:
        assert shuffles(inference.vocals_from_stems(stems)[0]) == 0
    finally:
        stems.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", with_size)


def test_stage_tables_with_audio_are_compressed(spark, root):
    assert speech_corpus.speech_corpus_job(spark, root).count() > 0
    tables = output_dir(spark, "speech_corpus", root)
    for stage in ("vocals", "chunks", "enhanced"):
        audio_files = spark.read.parquet(f"{tables}/{stage}/rows").inputFiles()
        filled = [f for f in audio_files if spark.read.parquet(f).count()]
        assert filled and all(f.endswith(".zstd.parquet") for f in filled)


def test_dataset_has_one_row_for_each_enhanced_file(spark):
    root = data_root("odd")
    table = speech_corpus.speech_dataset_build(spark, root).collect()
    files = duck(root).sql("select distinct path from media_files where starts_with(path, 'enhanced/') and ends_with(path, '.mp3')").fetchall()
    assert sorted(r.path for r in table) == sorted(f[0] for f in files)
    assert rows(speech_corpus.speech_dataset_build(spark, root)) == sorted(map(tuple, table), key=str)


def test_dataset_reads_places_from_file_names(spark):
    files = [("enhanced/7-9/001-010-20.mp3", 1.0), ("enhanced/7-9/x001-0-20.mp3", 1.0), ("enhanced/8-9/001-0-99999999999999999999.mp3", None)]
    episodes = [("9", "7", "b", "d"), ("10", "x", "t", None), ("7-9", None, "t", None)]
    texts = [(files[0][0], "en", "", None, "t")]
    found = speech_corpus.speech_dataset(
        spark.createDataFrame(files, "path string, duration_s double"), spark.createDataFrame(episodes, "eid string, pid string, title string, date string"),
        spark.createDataFrame(texts, "audio_file string, tagged_lang string, tagged_text string, large_text string, yue_text string"),
    )
    none = (None,) * 4
    assert rows(found) == sorted([
        (files[0][0], "9", "b", "d", 10, 20, 1.0, "en", "", None, "t"), (files[1][0], "9", "b", "d", None, None, 1.0, *none),
        (files[2][0], None, None, None, 0, None, None, *none),
    ], key=str)


@pytest.mark.parametrize("block", [7, 1500])
def test_padded_speech_equals_a_plain_loop_for_any_block(spark, root, block):
    expected = []
    for i, _, rate, channels in WAVES:
        mono = audio.mono_16k(rate, channels)
        score, loud = 0.0, np.zeros_like(mono)
        for at in range(0, len(mono), 400):
            frame = mono[at : at + 400]
            score = 0.75 * score + 0.25 * np.sqrt(np.mean(frame * frame))
            loud[at : at + 400] = score
        found = audio.segments(loud)
        for k, (start, end) in enumerate(found):
            low = (found[k - 1][1] + start) // 2 if k else 0
            high = (end + found[k + 1][0]) // 2 if k + 1 < len(found) else len(mono)
            start, end = max(start - 1600, low), min(end + 1600, high)
            expected.append((i, k, start, end, mono[start:end]))
    rows = sorted(signal.voice_activity_job(spark, root, block_frames=block).collect())
    assert [tuple(r)[:4] for r in rows] == [e[:4] for e in expected]
    assert all(np.allclose(r.samples, e[4], atol=1e-12) for r, e in zip(rows, expected))


def test_chunks_of_recordings_with_missing_frames_are_left_out(spark, tmp_path):
    root = audio.write_recordings(spark, tmp_path / "whole", WAVES[:2])
    frames = read_table(spark, root, "frames").where("audio_id <> 1 or frame_no <> 70")
    cut = str(tmp_path / "cut")
    frames.write.parquet(f"{cut}/frames.parquet")
    read_table(spark, root, "recordings").write.parquet(f"{cut}/recordings.parquet")
    assert {r.audio_id for r in signal.chunks(spark, cut).collect()} == {2}
    segments = signal.ops.segments_from_frames(read_table(spark, root, "frames"))
    assert [r.audio_id for r in signal.ops.incomplete_recordings(segments, frames).collect()] == [1]


def test_scan_lists_stored_files_without_reading_them(spark, root, tmp_path):
    odd = "a b%/é 日.parquet"
    os.makedirs(tmp_path / "a b%")
    (tmp_path / odd).write_bytes(b"12345")
    (tmp_path / "top.parquet").write_bytes(b"1")
    (tmp_path / "empty.parquet").write_bytes(b"")
    found = scan_files(spark, str(tmp_path), suffix=".parquet")
    assert {(r.path, r.length) for r in found.collect()} >= {(odd, 5), ("top.parquet", 1)}
    assert all(os.path.getsize(tmp_path / r.path) == r.length for r in found.collect())
    assert "ReadSchema: struct<path:string,modificationTime:timestamp,length:bigint>" in found._jdf.queryExecution().toString()
    assert {r.path for r in scan_files(spark, str(tmp_path), "a b%", recursive=False).collect()} == {odd}
    assert {r.path for r in scan_files(spark, str(tmp_path), suffix=".parquet", recursive=False).collect()} == {"top.parquet"}
