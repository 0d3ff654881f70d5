"""Spelling variants against a comparison of all pairs of invented words."""

import random

import pytest

from parlance.llm import spelling_variants


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


@pytest.mark.parametrize("block", [4096, 7])
def test_forms_and_roots_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling_variants, "BLOCK", block)
    pick = random.Random(block)
    counts = {"": 3, "é": 4, "x" * 300: 5, "x" * 299: 900}
    while len(counts) < 500:
        word = "".join(pick.choices("abé", k=pick.randrange(1, 9)))
        counts[word] = 5 ** pick.randrange(8)
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: f for w, f in form.items() if counts[f] >= 5 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    words = spark.createDataFrame([(w, n, "other") for w, n in counts.items()], "word string, n long, form string")
    found = {tuple(r) for r in spelling_variants.group_variants(words).collect()}
    assert found == {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert spelling_variants.group_variants(words.limit(0)).count() == 0


def test_words_are_counted_over_all_texts(spark):
    texts = [(1, "Garden garden, GARDEN-gate Épée"), (1, "Garden garden, GARDEN-gate Épée"), (None, None), (2, ""), (3, "y" * 70_000)]
    counted = spelling_variants.count_words(spark.createDataFrame(texts, "doc_id long, text string"), min_length=4, min_count=2)
    assert {tuple(r) for r in counted.collect()} == {("garden", 6), ("gate", 2), ("Épée", 2)}
