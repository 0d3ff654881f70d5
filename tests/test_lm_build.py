"""Building a language model: counts in plain Python, and ARPA text files."""

import math
from collections import Counter, defaultdict

import pytest

from parlance.operators.lm_build import build_lm
from parlance.plans import lm
from parlance.plans.transcripts import merged_results
from parlance.sources.arpa import ArpaFormatError, load_arpa, load_arpa_text, write_arpa_text
from parlance.sources.tables import read_table
from tests.conftest import data_root


def counted(texts):
    """(log10 p, log10 back-off) of all n-grams up to three words."""
    grams = [Counter(tuple(t[k : k + n]) for t in texts for k in range(len(t) - n + 1)) for n in (1, 2, 3)]
    total = sum(n for (word,), n in grams[0].items() if word != "<s>") + 1
    p = {g: n / total for g, n in grams[0].items()} | {("<unk>",): 1 / total}
    after = defaultdict(dict)
    for longer in grams[1:]:
        for g, n in longer.items():
            after[g[:-1]][g[-1]] = n
    for context in sorted(after, key=len):
        for word, n in after[context].items():
            p[*context, word] = (n - 0.5) / sum(after[context].values())
    out = {}
    for g, value in p.items():
        weight = 1.0
        if g in after:
            weight = 0.5 * len(after[g]) / sum(after[g].values()) / (1 - sum(p[*g[1:], w] for w in after[g]))
        out[g] = (0.0 if g == ("<s>",) else math.log10(value), math.log10(weight))
    return out


def assert_model(found, expected):
    found = {tuple(r.words): (r.logprob, r.backoff) for r in found.collect()}
    assert found.keys() == expected.keys()
    assert all(abs(a - b) < 2e-6 for g in found for a, b in zip(found[g], expected[g]))


def test_model_of_saved_transcripts_equals_counts_in_python(spark):
    root = data_root("sf0.01")
    special = {r.token_id: r.special for r in read_table(spark, root, "token_vocab").collect()}
    rows = merged_results(spark, root).where("model in ('asr-large', 'asr-yue') and token_ids is not null").collect()
    texts = [["<s>", *[chr(i + 100) for i in r.token_ids if not special[i]], "</s>"] for r in rows if all(i in special for i in r.token_ids)]
    assert len(texts) > 20
    assert_model(lm.lm_build_job(spark, root), counted(texts))


def test_small_and_empty_models(spark, tmp_path):
    texts = [["<s>", "a", "\x85", "a", "</s>"], ["<s>", "</s>"], ["<s>", "a", "a", "a", "</s>"]]  # invented; one word is white space
    write_arpa_text(build_lm(spark.createDataFrame([(t,) for t in texts], "words array<string>")), str(tmp_path / "m"))
    assert_model(load_arpa_text(spark, str(tmp_path / "m")), counted(texts))
    none = build_lm(spark.createDataFrame([], "words array<string>"))
    assert [tuple(r.words) for r in none.collect()] == [("<unk>",)]


def test_text_file_and_numbered_lines_give_the_same_entries(spark, tmp_path):
    lines = read_table(spark, data_root("sf0.001"), "arpa_lines")
    path = str(tmp_path / "text")
    lines.repartition(3).select("line").write.text(path)
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert rows(load_arpa_text(spark, path)) == rows(load_arpa(lines))
    lines.where("line_no % 50 <> 20").select("line").write.text(str(tmp_path / "cut"))
    with pytest.raises(ArpaFormatError):
        load_arpa_text(spark, str(tmp_path / "cut"))
