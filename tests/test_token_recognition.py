"""Runs of the token recognisers, and the choice among transcripts, against plain Python."""

import math

import numpy as np
import pytest

from parlance.operators import transcripts
from parlance.operators.lm import BOS_ID, UNK_ID
from parlance.plans import recognition
from parlance.session import output_dir
from tests import audio
from tests.test_lm import brute_score, random_model

SPEECH = 0.5
PROMPT = audio.noise(11, (20_000, SPEECH))
LONG = audio.noise(12, (600_000, 0.15))  # more than one window
BROKEN = audio.noise(13, (20_000, SPEECH))
BROKEN[100] = np.inf  # made up for these tests, like the clipped samples
CLIPPED = audio.noise(14, (40_000, SPEECH))
CLIPPED[:4] = 1.5
WAVES = [
    (5, "prompt.mp3", 16_000, [PROMPT]), (6, "long.mp3", 16_000, [LONG]), (7, "broken.mp3", 16_000, [BROKEN]), (8, None, 8_000, [audio.noise(15, (20_500, SPEECH))] * 2),
    (9, "clipped.mp3", 16_000, [CLIPPED]), (10, "done.mp3", 16_000, [PROMPT]), (11, "long.mp3", 16_000, [PROMPT]),
]
HEARD = {6: "long.mp3", 5: "prompt.mp3", 8: "8"}


@pytest.fixture(scope="module")
def model():
    return random_model(4, order=3)


@pytest.fixture
def root(spark, tmp_path, model):
    outputs = [(1, "done.mp3", "asr-large", None, [1, 2]), (2, "done.mp3", "asr-yue", None, []), (3, "prompt.mp3", "asr-tagged", "x", None)]
    outputs = spark.createDataFrame(outputs, "output_id long, audio_file string, model string, raw_text string, token_ids array<int>").selectExpr("*", "timestamp_ntz '2024-01-01 00:00:00' as written_at")
    return audio.write_recordings(
        spark, tmp_path, WAVES, asr_outputs=outputs,
        token_vocab=spark.range(5000).selectExpr("cast(id as int) token_id", "concat(id, ' ') piece", "id % 7 = 0 special"),
        arpa_lines=spark.createDataFrame(list(enumerate(model[0], 1)), "line_no long, line string"),
        decoder_prompts=spark.createDataFrame([("asr-large", 50325, [7, 8], 5000), ("asr-yue", 50260, [], None)], "model string, language_id int, text_ids array<int>, blank_id int"),
    )


def text(ids):
    return "".join(f"{i} " for i in ids if i % 7)


def loud_seconds(wave):
    return [int(np.count_nonzero(np.abs(wave[at : at + 16_000]) >= 0.1)) for at in range(0, len(wave), 16_000)]


def mono(i):
    return next(audio.mono_16k(rate, channels) for k, _, rate, channels in WAVES if k == i)


def test_prompted_run_equals_plain_python_and_goes_on(spark, root):
    start = 50258 + 50325 + 50359 + 50363 + 7 + 8 + 5000
    expected = {"done.mp3": text([1, 2])}
    for i, name in HEARD.items():
        heard = loud_seconds(np.concatenate([PROMPT[:8000], np.zeros(8000), mono(i)]))
        expected[name] = text([(h + start) % 5000 for h in heard])
    found = recognition.prompted_transcription_job(spark, root).collect()
    assert {r.audio_file: r.transcription for r in found} == expected and len(found) == len(expected)
    failed = spark.read.parquet(output_dir(spark, "asr-large_failed", root)).collect()
    assert {tuple(r) for r in failed} == {("broken.mp3", "bad audio"), ("clipped.mp3", "bad audio")}
    assert sorted(recognition.prompted_transcription_job(spark, root).collect()) == sorted(found)


def test_guided_run_equals_plain_python(spark, root, model):
    _, lp, bo = model
    known = lambda w: w if (w,) in lp else UNK_ID
    expected = {"done.mp3": ""}
    for i, name in HEARD.items():
        chosen = []
        for h in loud_seconds(mono(i)):
            context = tuple([BOS_ID, *map(known, chosen)][-2:])
            totals = []
            for k in range(10):
                token = (h + 37 * k) % 3000
                lm = brute_score(context, known(token), lp, bo) if chosen else 0
                totals.append((-k / 2 + 0.25 * math.log(10) * lm, -k, token))
            chosen.append(max(totals)[2])
        expected[name] = text(chosen)
    found = recognition.lm_guided_transcription_job(spark, root).collect()
    assert {r.audio_file: r.transcription for r in found} == expected and len(found) == len(expected)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_consensus_equals_plain_python(spark):
    texts = [None, "", "Good day", "good　DAY", "gute Tage", "\U0001f600é 日本", "é日", "É日 "]
    rows = [(f"{a}-{b}-{c}", texts[a], texts[b], texts[c]) for a in range(8) for b in range(8) for c in range(8)]
    expected = set()
    small = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for name, *own in rows:
        plain = {m: "".join(t.split()).translate(small) for m, t in zip(transcripts.WIDE_TEXTS, own) if t is not None}
        means = []
        for k, m in enumerate(plain):
            others = [distance(plain[m], plain[o]) / max(len(plain[m]), len(plain[o]), 1) for o in plain if o != m]
            means.append((sum(others) / len(others) if others else None, k, m))
        if means:
            mean, _, m = min(means)
            expected.add((name, m, own[list(transcripts.WIDE_TEXTS).index(m)], mean, len(plain)))
    wide = spark.createDataFrame(rows, "audio_file string, large_text string, yue_text string, tagged_text string")
    assert {tuple(r) for r in transcripts.transcript_consensus(wide).collect()} == expected
