"""Back-off scoring of any model order against a plain recursive scorer.

The models are random 4-gram models written as ARPA text lines (made up for
the test): every word is a single character whose code is id + 100, plus
<s>, </s> and <unk>. Some contexts have no back-off weight, some
probabilities are written with an exponent.
"""

import math
import random

import pytest

from parlance.operators import lm
from parlance.sources.arpa import load_arpa

WORDS = list(range(12))


def word(i):
    return {lm.BOS_ID: "<s>", lm.EOS_ID: "</s>", lm.UNK_ID: "<unk>"}.get(i, chr(i + 100))


def random_model(seed, order=4):
    rng = random.Random(seed)
    vocab = WORDS + [lm.BOS_ID, lm.EOS_ID, lm.UNK_ID]
    grams = {1: {(w,) for w in vocab}}
    for n in range(2, order + 1):
        grams[n] = set()
        for ctx in grams[n - 1]:
            for w in vocab:
                if w != lm.BOS_ID and rng.random() < 0.35:
                    grams[n].add(ctx + (w,))
    lp = {g: -round(rng.uniform(0.1, 4.0), 4) for n in grams for g in grams[n]}
    bo = {g: -round(rng.uniform(0.0, 1.0), 4) for n in grams if n < order for g in grams[n] if rng.random() < 0.8}
    lines = ["\\data\\"] + [f"ngram {n}={len(grams[n])}" for n in grams] + [""]
    for n in sorted(grams):
        lines.append(f"\\{n}-grams:")
        for g in sorted(grams[n]):
            p = f"{lp[g]:.4e}" if rng.random() < 0.1 else f"{lp[g]}"
            text = " ".join(word(i) for i in g)
            lines.append(f"{p}\t{text}\t{bo[g]}" if g in bo else f"{p}\t{text}")
        lines.append("")
    lines.append("\\end\\")
    return lines, lp, bo


def brute_score(ctx, w, lp, bo):
    """log10 p(w | ctx) by recursive back-off."""
    if ctx + (w,) in lp:
        return lp[ctx + (w,)]
    if not ctx:
        return lp[(lm.UNK_ID,)]
    return bo.get(ctx, 0.0) + brute_score(ctx[1:], w, lp, bo)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_backoff_equals_recursive_scorer(spark, seed):
    lines, lp, bo = random_model(seed)
    df = spark.createDataFrame(list(enumerate(lines, 1)), "line_no long, line string")
    model = lm.model_table(load_arpa(df))
    assert lm.model_order(model) == 4
    rng = random.Random(seed)
    pairs = set()
    for _ in range(400):
        ctx = tuple(rng.choice(WORDS + [lm.UNK_ID]) for _ in range(rng.randint(0, 3)))
        if rng.random() < 0.3:
            ctx = (lm.BOS_ID,) + ctx[:2]
        pairs.add((ctx, rng.choice(WORDS + [lm.EOS_ID, lm.UNK_ID])))
    rows = [(list(c), w) for c, w in pairs]
    got = lm.score_pairs(spark.createDataFrame(rows, "ctx array<int>, w int"), model).collect()
    assert len(got) == len(pairs)
    for r in got:
        want = brute_score(tuple(r["ctx"]), r["w"], lp, bo)
        assert math.isclose(r["lm"], want, abs_tol=1e-9), (r["ctx"], r["w"], r["lm"], want)


def test_unknown_words_map_to_unk(spark):
    lines, lp, bo = random_model(5, order=2)
    df = spark.createDataFrame(list(enumerate(lines, 1)), "line_no long, line string")
    model = lm.model_table(load_arpa(df))
    rows = spark.createDataFrame([(1, [3, 999, 4]), (2, []), (3, [999])], "k long, ids array<int>")
    out = {r["k"]: r["ids"] for r in lm.map_unknown(rows, model, "ids", is_array=True, key="k").collect()}
    assert out == {1: [3, lm.UNK_ID, 4], 2: [], 3: [lm.UNK_ID]}
    words = spark.createDataFrame([(1, 7), (2, 999), (3, None)], "k long, w int")
    got = {r["k"]: r["w"] for r in lm.map_unknown(words, model, "w", is_array=False).collect()}
    assert got == {1: 7, 2: lm.UNK_ID, 3: lm.UNK_ID}


@pytest.mark.parametrize("order", [1, 2, 4])
def test_contexts_are_scored_from_left_to_right(spark, order):
    lines, lp, bo = random_model(7, order)
    model = lm.model_table(load_arpa(spark.createDataFrame(list(enumerate(lines, 1)), "line_no long, line string")))
    rng = random.Random(7)
    contexts = [[rng.choice([*WORDS, 999]) for _ in range(n)] for n in (1, 2, 3, 5, 40)]
    contexts.append(contexts[-1][:20])  # a shared beginning
    steps = [(k, [5, lm.START_TOKEN, *c]) for k, c in enumerate([*contexts, contexts[0]])]
    found = lm.ngram_prefix_score(spark.createDataFrame(steps, "step_id long, prefix_ids array<int>"), model).collect()
    assert len(found) == len(steps)
    for r in found:
        words = [lm.BOS_ID, *(w if w != 999 else lm.UNK_ID for w in steps[r.step_id][1][2:])]
        want = sum(brute_score(tuple(words[max(i - order + 1, 0) : i]), words[i], lp, bo) for i in range(1, len(words)))
        assert r.m == len(words) - 1 and math.isclose(r.prefix_lm, want, abs_tol=1e-9)


def test_size_of_context_rows_grows_with_length_only(spark):
    def size(length):
        one = spark.createDataFrame([(1, list(range(length)))], "id long, context array<int>")
        return sum(len(r.ctx) + 2 for r in lm.context_positions(one, 3).collect())

    assert size(200) <= 2 * size(100) + 4
