"""Token files: exact round trip, order, and searches that skip most rows."""

import os
import random

from tokenizers import Tokenizer

from parlance.llm import token_files

SCHEMA = "doc_id long, text string, part int, tokens int"
# Invented; white space of all kinds, a special token's text and letters of several scripts.
PIECES = [" ", " ", "\n", "\t", "\x1c", "\x85", "\xa0", " ", "　", "﻿", "a", "word", "It's", "É", "日本", "7", "_", "-", "(", "<|endoftext|>"]


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_files_hold_the_library_s_ids_in_order(spark, tmp_path):
    pick = random.Random(3)
    texts = ["".join(pick.choices(PIECES, k=pick.randrange(25))) for _ in range(900)] + [None, "", "long " * 40_000, "same", "same"]
    rows = [(3 * k, t, 1, 2) for k, t in enumerate(texts)] + [(0, "same id", None, None), (None, "no id", None, None)]
    pick.shuffle(rows)
    token_files.write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(5), str(tmp_path / "t"), tokenizer())
    found = sorted(token_files.read_token_files(spark, str(tmp_path / "t")).collect(), key=lambda r: r.start)
    library = Tokenizer.from_file(tokenizer())
    expected = {(i, tuple(library.encode(t or "", add_special_tokens=False).ids + [0])) for i, t, _, _ in rows}
    assert {(r.doc_id, tuple(r.tokens)) for r in found} == expected and len(found) == len(rows)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    at = 0
    for row in found:
        assert row.start == at and row.n_tokens == len(row.tokens)
        at += row.n_tokens


def test_searches_by_id_reach_the_files(spark, tmp_path):
    docs = spark.range(3000).selectExpr("id as doc_id", "concat('text ', id) as text")
    token_files.write_token_files(docs, str(tmp_path / "t"), tokenizer())
    one = token_files.read_token_files(spark, str(tmp_path / "t")).where("doc_id = 1234")
    assert one.count() == 1 and "EqualTo(doc_id,1234)" in one._jdf.queryExecution().toString()
    token_files.write_token_files(docs.limit(0), str(tmp_path / "none"), tokenizer())
    assert token_files.token_checksums(token_files.read_token_files(spark, str(tmp_path / "none"))).count() == 0
