"""Periodic runs against a search for every period, on invented word sequences."""

import random

from parlance.llm.periodic_runs import find_runs, run_digests

SCHEMA = "doc_id long, text string, runs int"


def all_runs(words, min_words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(min_words, 2 * period):
                found.setdefault((start, at + period), period)
            at += at == start
    return sorted((start, period, end - start) for (start, end), period in found.items())


def invented(seed):
    pick = random.Random(seed)
    words = pick.choices("abcdefghijkl"[: 1 + seed % 12], k=pick.randrange(80))
    for _ in range(seed % 4):
        at, period = pick.randrange(len(words) + 1), pick.randrange(1, 12)
        words[at:at] = words[at : at + period] * pick.randrange(1, 6)
    return pick.choice([" ", "\n", " \t "]).join(words) + " " * (seed % 2)


def test_runs_equal_a_search_for_every_period(spark):
    wave = "".join("ab"[bin(k).count("1") % 2] for k in range(1 << 11))
    texts = [None, "", " \n", "one", "a " * 3000, "A a " * 20, "x" * 60_000, " ".join(wave), " ".join(wave) + " b a" * 9, *map(invented, range(400))]
    rows = [(k, t, 1) for k, t in enumerate(texts)] + [(None, "u v " * 9, None), (9, "u v " * 9, 1)]
    found = find_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    for (_, text, _), row in zip(rows, found):
        words = (text or "").split()
        expected = all_runs(words, 12)
        repeats = {k for start, period, length in expected for k in range(start + period, start + length)}
        assert [(r["start"], r["period"], r["length"]) for r in row.runs] == expected
        assert row.collapsed == " ".join(w for k, w in enumerate(words) if k not in repeats)
    assert sum(len(r.runs) > 0 for r in found) > 100


def test_the_longest_run_is_named(spark):
    rows = [(1, "go " * 12 + "x " + "u v " * 7 + "y " + "r s " * 7, 0), (2, "nothing here", 0)]
    first, second = run_digests(find_runs(spark.createDataFrame(rows, SCHEMA))).collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (3, 13, 14, 2, 7000)
    assert (second.n_runs, second.start, second.exponent_milli) == (0, None, None)
    assert run_digests(find_runs(spark.createDataFrame([], SCHEMA))).count() == 0
