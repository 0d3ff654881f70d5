"""Prepare the table ``documents`` for training, stage by stage.

Each stage takes (spark, docs, root) and returns a DataFrame. ``run`` writes
every stage's rows as Parquet to the shared checkpoint folder and reads them
back as the next stage's input, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.llm import decontamination, jaccard_join, language_id, line_dedup, queries, sentencepiece_codec
from parlance.session import checkpoint_dir
from parlance.sources.tables import read_table

#: Characters of neighbouring lines from which a repeated passage counts as boilerplate.
PASSAGE = 80


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without a
    letter or far from every language go."""
    model = language_id.train_languages(docs)
    found = language_id.identify_languages(docs, model)
    return found.where("not lang_rejected").select(*[f"`{c}`" for c in docs.columns])


def own_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with their own lines: passages of ``PASSAGE`` characters or
    more whose lines ten or more of them share stay in the first one only, so
    that no text is lost with its copies. Shorter common lines stay everywhere.
    Documents that this leaves without a word go."""
    kept = line_dedup.apply_bitmaps(docs, line_dedup.shared_line_bitmaps(docs, keep_first=True, keep_repeats=True, min_run=PASSAGE))
    kept = kept.where((F.col("n_dropped") == 0) | (line_dedup.line_key(F.col("text")) != ""))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*[f"`{c}`" for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_join.keep_one_per_group(docs)


def without_test_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that contain no item of the table ``benchmark``."""
    return decontamination.drop_documents_with_test_items(docs, decontamination.build_index(read_table(spark, root, "benchmark")))


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document with their byte spans, ready for training."""
    return sentencepiece_codec.encode_texts(docs.select("doc_id", "text"), queries.tokenizer_model()).drop("text")


STAGES = [
    ("language identification", known_languages),
    ("line deduplication", own_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_test_items),
    ("tokenization", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``root``."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
