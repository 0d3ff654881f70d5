"""Whole jobs over the tables ``documents``, ``labels`` and ``benchmark``.

Each takes (spark, root), applies one operator of this package to every
document and returns one row per document, or per document and test item.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.llm import decontamination, jaccard_join, language_id, line_dedup, pii, quality, secret_scan, sentencepiece_codec, sharding, token_files, toxicity
from parlance.session import checkpoint_dir
from parlance.sources.tables import read_table

SHARDS = 8


def tokenizer_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def fold(key: str, folds: int) -> Column:
    """Fold of a row for held-out measurement, from its id alone."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def _number(spans: Column, kind: str) -> Column:
    """How many of the spans are of this kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _digest(spans: Column, *order: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", *[s[c].cast("string") for c in order])), ",")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, and its shard with one more shard."""
    tree = sharding.even_tree(SHARDS)
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"), F.crc32(F.col("text").cast("binary")).alias("text_crc32")
    )
    placed = sharding.assign_shards(docs, "doc_id", tree)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", sharding.shard_of(F.col("doc_id"), sharding.grown_tree(tree)).alias("grown_shard")
    )


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines found in ten or more documents."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    kept = line_dedup.apply_bitmaps(docs, line_dedup.shared_line_bitmaps(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from three folds of four."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = language_id.train_languages(docs.where(fold("doc_id", 4) != 2))
    found = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_rejected").alias("rejected"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from four folds of five."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(fold("doc_id", 5) != 0)
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by pattern, and all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.train_markov(secret_scan.labelled_strings(docs)))
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    counts = {f"n_{kind}": _number(base, kind) for kind in secret_scan.PATTERNS}
    order = ("kind", "start", "end")
    return found.withColumns(counts).select("doc_id", *counts, F.sha2(_digest(base, *order), 256).alias("base_sha256"), _digest(F.col("secrets"), *order).alias("spans"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their word triples."""
    docs = read_table(spark, root, "documents")
    return jaccard_join.near_duplicate_groups(docs, words=3, percent=90).select("doc_id", "n_shingles", "component_id")


def token_round_trips(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    return sentencepiece_codec.round_trip_digests(read_table(spark, root, "documents"), tokenizer_model())


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by pattern, and all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs, pii.train_crf(pii.labelled_table()))
    base = F.filter("pii", lambda s: s["pattern"])
    counts = {f"n_{kind}": _number(base, kind) for kind in pii.KINDS}
    order = ("kind", "start", "end")
    return found.withColumns(counts).select("doc_id", *counts, F.sha2(_digest(base, *order), 256).alias("base_sha256"), _digest(F.col("pii"), *order).alias("spans"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    measured = quality.measure_quality(docs, quality.train_quality(docs, read_table(spark, root, "labels")))
    return measured.drop("text")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Test items that stand in documents."""
    index = decontamination.build_index(read_table(spark, root, "benchmark"))
    return decontamination.find_test_items(read_table(spark, root, "documents"), index)


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document, written as ORC files and read back: where
    each document starts among all ids, how many it has, and their checksum."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/token-ids-{uuid.uuid4().hex}"
    token_files.write_token_files(read_table(spark, root, "documents"), folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_files.token_checksums(token_files.read_token_files(spark, folder))
