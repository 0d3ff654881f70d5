"""n-gram language model in ARPA text, loaded as a table.

Entries are the tab-containing lines inside a ``\\N-grams:`` section:
``log10prob<TAB>words[<TAB>backoff]``; a missing back-off is 0. The section
headers are a handful of lines (one per order), so their line numbers are
collected and turned into a range filter; the entries themselves never leave
the executors. Each order's entry count is checked against its
``ngram N=count`` line.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SECTION = r"^\\([0-9]+)-grams:$"
_COUNT = r"^ngram ([0-9]+)=([0-9]+)$"


class ArpaFormatError(ValueError):
    """The ARPA text does not match its own header."""


def load_arpa(lines: DataFrame, validate: bool = True) -> DataFrame:
    """``(ord int, words array<string>, logprob double, backoff double)``."""
    marks = (
        lines.where(
            F.col("line").rlike(_SECTION)
            | (F.col("line") == "\\end\\")
            | (F.col("line") == "\\data\\")
        )
        .select("line_no", "line")
        .collect()
    )
    marks = sorted((r["line_no"], r["line"]) for r in marks)
    inside = F.lit(False)
    for (start, text), nxt in zip(marks, marks[1:] + [(None, None)]):
        if not re.match(_SECTION, text):
            continue
        cond = F.col("line_no") > start
        if nxt[0] is not None:
            cond = cond & (F.col("line_no") < nxt[0])
        inside = inside | cond
    fields = F.split(F.col("line"), "\t")
    entries = lines.where(inside & F.col("line").contains("\t")).select(
        F.get(fields, 0).cast("double").alias("logprob"),
        F.split(F.get(fields, 1), " ").alias("words"),
        F.coalesce(F.get(fields, 2).try_cast("double"), F.lit(0.0)).alias("backoff"),
    )
    out = entries.select(F.size("words").cast("int").alias("ord"), "words", "logprob", "backoff")
    if validate:
        check_counts(lines, out)
    return out


def check_counts(lines: DataFrame, entries: DataFrame) -> None:
    """Raise when an order's entry count differs from its header count."""
    declared = {
        int(r["o"]): int(r["n"])
        for r in lines.where(F.col("line").rlike(_COUNT))
        .select(
            F.regexp_extract("line", _COUNT, 1).alias("o"),
            F.regexp_extract("line", _COUNT, 2).alias("n"),
        )
        .collect()
    }
    found = {int(r["ord"]): int(r["count"]) for r in entries.groupBy("ord").count().collect()}
    if declared != found:
        raise ArpaFormatError(f"entry counts {found} differ from header {declared}")


def write_arpa_text(entries: DataFrame, path: str) -> None:
    """Write a model (``ord``, ``words``, ``logprob``, ``backoff``) as ARPA text.

    The parts under ``path``, in the order of their names, are one text: the
    header with the entry counts, the sections by order, the end mark. The
    highest order has no back-off.
    """
    spark = entries.sparkSession
    counts = {r["ord"]: r["count"] for r in entries.groupBy("ord").count().collect()}
    marks = [(0, 0, "\\data\\"), *[(0, o, f"ngram {o}={n}") for o, n in sorted(counts.items())]]
    marks += [(o, 0, f"\n\\{o}-grams:") for o in sorted(counts)] + [(max(counts, default=0) + 1, 0, "\n\\end\\")]
    number = lambda c: F.format_string("%.6f", F.col(c))
    backoff = F.when(F.col("ord") < max(counts, default=0), number("backoff"))
    line = F.concat_ws("\t", number("logprob"), F.array_join("words", " "), backoff)
    rows = entries.select(F.col("ord").alias("section"), F.lit(1).alias("place"), line.alias("line"))
    lines = spark.createDataFrame(marks, "section int, place int, line string").unionByName(rows)
    lines.repartitionByRange("section", "place", "line").sortWithinPartitions("section", "place", "line").select("line").write.mode("overwrite").text(path)


def load_arpa_text(spark: SparkSession, path: str) -> DataFrame:
    """Load ARPA text by its path: columns as in ``load_arpa``.

    Text files have no line numbers. An entry is a line with a tab, and its
    order is its number of words; the header's counts tell if any are missing.
    """
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    fields = F.split("line", "\t")
    words = F.split(F.get(fields, 1), " ")
    out = lines.where(F.col("line").contains("\t")).select(
        F.size(words).alias("ord"), words.alias("words"), F.get(fields, 0).cast("double").alias("logprob"),
        F.coalesce(F.get(fields, 2).try_cast("double"), F.lit(0.0)).alias("backoff"),
    )
    check_counts(lines, out)
    return out
