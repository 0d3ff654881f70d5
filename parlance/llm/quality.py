"""Quality rules, and a hashed n-gram model of trusted texts beside them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlance.llm.arrays import GAP, GAPS, bind, number_table

#: Slots that word pairs are hashed into, and words of a window that repeats.
SLOTS, WINDOW = 1 << 14, 5


def words_of(text: Column) -> Column:
    """Words of a text; none for a null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(GAPS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{GAP}]+", -1))


def _pair_slots(words: Column) -> Column:
    """Hash slot of each word with the word after it; the last has none."""
    return bind(words, lambda every: F.transform(every, lambda w, k: F.pmod(F.xxhash64(w, F.get(every, k + 1)), F.lit(SLOTS)).cast("int")))


def _repeated(words: Column) -> Column:
    """Words inside windows that the text has more than once."""
    hashes = F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - WINDOW + 1, F.lit(0))), lambda w, k: F.xxhash64(w, *[F.get(words, k + n) for n in range(1, WINDOW)]))

    def places(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        equal = lambda s, other: F.coalesce(s["h"] == other["h"], F.lit(False))
        again = bind(ordered, lambda o: F.filter(o, lambda s, k: equal(s, F.get(o, k + 1)) | equal(s, F.get(o, k - 1))))
        return F.sort_array(F.transform(again, lambda s: s["k"]))

    def covered(at: Column) -> Column:
        fresh = F.transform(at, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(fresh, F.lit(0).cast("long"), lambda s, n: s + n)

    return bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(bind(places(h), covered)))


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", *, trusted: int = 20_000) -> list[int]:
    """Log-likelihood ratio of each hash slot, trusted against all texts, in
    thousandths.

    Trusted texts are those labelled 1, at most about ``trusted`` of them,
    chosen by a hash of the id. The other side counts the word pairs of every
    text. Both counts are smoothed by one; without trusted texts all ratios
    are 0. The table has a fixed size.
    """
    good = labels.where(F.col(label_col) == 1).select(F.col(id_col).alias("id")).where("id is not null").distinct()
    share = trusted / max(good.count(), 1)
    good = good.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000).withColumn("trusted", F.lit(1))
    texts = docs.select(F.col(id_col).alias("id"), words_of(F.col(text_col).cast("string")).alias("words")).join(F.broadcast(good), "id", "left")
    pairs = texts.select("trusted", F.explode(_pair_slots(F.col("words"))).alias("slot"))
    counts = {r.slot: (r.good, r.all) for r in pairs.groupBy("slot").agg(F.count("trusted").alias("good"), F.count("*").alias("all")).collect()}
    good_total, total = (sum(c[k] for c in counts.values()) + SLOTS for k in (0, 1))
    if good_total == SLOTS:
        return [0] * SLOTS
    pairs_of = (counts.get(slot, (0, 0)) for slot in range(SLOTS))
    return [round(1000 * math.log((g + 1) / good_total * total / (n + 1))) for g, n in pairs_of]


def measure_quality(docs: DataFrame, ratios: list[int], text_col: str = "text", *, least_ratio: float = -0.15) -> DataFrame:
    """Rows of ``docs`` with counts, the model's ratio and a verdict.

    ``n_words``; ``word_chars``: characters in words; ``n_symbols``: characters
    of ``#*$%&|<>``; ``n_dup_lines``: lines with a word that equal an earlier
    one; ``n_repeat_words``: words in five-word windows that occur twice or
    more; ``base_failed``: fewer than 10 words, or more than a fifth of them
    repeated; ``quality_ratio``: mean log-likelihood ratio of the word pairs;
    ``kept``: the rules hold and the ratio is at least ``least_ratio``. Null
    and empty texts have no words and fail. Columns of these names in ``docs``
    are replaced.
    """
    docs = docs.drop("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "quality_ratio", "kept")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(GAPS)) != "")
    score = lambda words: F.aggregate(_pair_slots(words), F.lit(0).cast("long"), lambda s, slot: s + F.get(number_table(ratios), slot))
    counts = bind(words_of(text), lambda w: F.struct(F.size(w).cast("long").alias("n"), F.char_length(F.array_join(w, "")).cast("long").alias("chars"), _repeated(w).alias("again"), score(w).alias("score")))
    # The given columns travel as one, so that their names are free.
    symbols = F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long")
    step = docs.select(F.struct("*").alias("row"), counts.alias("counts"), lines.alias("lines"), symbols.alias("n_symbols"))
    step = step.withColumns({
        "word_chars": F.col("counts.chars"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "n_words": F.col("counts.n"),
        "n_repeat_words": F.col("counts.again"),
        "quality_ratio": F.col("counts.score") / (1000.0 * F.greatest(F.col("counts.n"), F.lit(1))),
    })
    step = step.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    step = step.withColumn("kept", ~F.col("base_failed") & (F.col("quality_ratio") >= least_ratio))
    return step.select("row.*", "word_chars", "n_symbols", "n_dup_lines", "n_words", "n_repeat_words", "quality_ratio", "base_failed", "kept")
