"""Column names that operators use inside, and what the models add to the patterns."""

import base64
import hashlib

import pytest
from pyspark.sql import functions as F

from parlance.llm import pii, quality, secret_scan, sharding

# Every name that one of these operators gives a column of its own.
INNER = ["row", "key", "part", "rank", "start", "size", "base", "random", "kind", "end", "counts", "lines", "a.b"]


def test_no_column_name_clashes(spark):
    docs = spark.range(60).withColumn("text", F.lit("password: hunter22 " + "x" * 20)).withColumns({c: F.lit(c) for c in INNER})
    docs = docs.withColumn("maps", F.array(F.create_map(F.lit("k"), F.lit(1))))
    given = sorted(map(str, docs.collect()))
    for found in (sharding.assign_shards(docs, "id", sharding.even_tree(4)), secret_scan.find_secrets(docs, [0] * len(secret_scan.ALPHABET) ** 2), quality.measure_quality(docs, [0] * quality.SLOTS)):
        assert found.columns[: len(docs.columns)] == docs.columns
        assert sorted(map(str, found.select(*[f"`{c}`" for c in docs.columns]).collect())) == given


@pytest.fixture(scope="module")
def ratios(spark):
    """Learnt from invented program text, with numbers and identifiers."""
    names = "user order total request index value parser window config buffer handle column".split()
    lines = [f"{a}_{b}_{k} = {b}{a.title()}Count2 + {k * 7919 * 104729 % 10**12:012d} # {a}-{k:06d}" for k, a in enumerate(names * 9) for b in names[:6]]
    return secret_scan.train_markov(secret_scan.labelled_strings(spark.createDataFrame([(line,) for line in lines], "text string")))


def test_keys_without_a_pattern_are_told_from_ordinary_strings(spark, ratios):
    # Invented keys: digests in two notations, none after a word like "token".
    digests = [hashlib.sha256(f"made up {k}".encode()).digest() for k in range(100)]
    keys = [base64.b64encode(d).decode()[:32] for d in digests] + [d.hex()[:20] for d in digests]
    plain = [str(int.from_bytes(d[:9], "big"))[:18] for d in digests]
    plain += [f"{a}_{b}_{k}" for k, a in enumerate(["bufferWindow", "order_total", "configParser"] * 30) for b in ("column_index", "requestHandle")]
    rows = [(s, True) for s in keys] + [(s, False) for s in plain]
    docs = spark.createDataFrame(rows, "string string, secret boolean").withColumn("text", F.concat(F.lit("see "), "string", F.lit(" there")))
    found = secret_scan.find_secrets(docs, ratios).select("string", "secret", (F.size("secrets") > 0).alias("hit")).collect()
    hits = [r.secret for r in found if r.hit]
    assert sum(hits) >= 0.9 * len(keys) and sum(hits) >= 0.95 * len(hits)


# Invented lines, none of which is in the training table; personal data in brackets.
HELD_OUT = """
Yesterday Mr. [name Hugo Weber] came by at 8
Our new shop: [address 88 Cedar Road], near the lake
ask for a quote on [phone 646-555-0110] or come in
please call [phone (808) 555-0123] again
Visa [card 4532 7153 3790 1240] was declined
Dear [name Sofia Rossi], welcome
Ms [name Nora Klein] wrote 3 books
go to [address 9 Elm Street] and ring twice
The Green Party won 12 seats in Bern
number 7392018844120392 is free
THE MAN FROM MR AND MRS, 14 TIMES
Wide fields. Long roads. No 5 came last
Le total de 2019 est 48 pour cent
on 2023-11-30 at 17:45 in Room 4
""".strip().split("\n")


def test_personal_data_without_a_pattern_is_found(spark):
    table = pii.labelled_table(HELD_OUT)
    docs = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(table)], "id long, text string")
    found = pii.find_personal_data(docs, pii.train_crf(pii.labelled_table())).collect()
    assert all(not s.pattern for r in found for s in r.pii)
    assert {r.id: [(s.kind, s.start, s.end) for s in r.pii] for r in found} == {k: spans for k, (_, spans) in enumerate(table)}


def test_texts_are_labelled_alike_alone_and_together(spark):
    model = pii.train_crf(pii.labelled_table())
    texts = ["Mr", "Hugo Weber left", None, "", "call", "212-555-0142", "Mr. Hugo Weber " * 3000, "é Dr. Ada 日本"]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "id long, text string")
    together = {r.id: r.pii for r in pii.find_personal_data(docs.coalesce(1), model).collect()}
    assert together == {r.id: r.pii for k in range(len(texts)) for r in pii.find_personal_data(docs.where(f"id = {k}"), model).collect()}
    assert together[2] == together[3] == together[1] == [] and len(together[6]) == 3000
