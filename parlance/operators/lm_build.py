"""Build an n-gram language model from sentences, with absolute discounting.

Every n-gram gives up a fixed part of its count; what a context gives up is
spread over the words that never followed it, in proportion to the next lower
order. After any context the probabilities of all words sum to one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlance.session import materialize

BEGIN, END, UNKNOWN = "<s>", "</s>", "<unk>"


def sentences(results: DataFrame, vocab: DataFrame, offset: int = 100) -> DataFrame:
    """``words`` of every result whose tokens are all in the vocabulary: one
    character for each that is not special (code: its id plus ``offset``),
    between the marks of begin and end."""
    character = F.decode(F.unhex(F.lpad(F.hex(F.col("token_id") + offset), 8, "0")), "UTF-32")
    lookup = vocab.select("token_id", "special", character.alias("word"))
    tokens = results.where("token_ids is not null").select("output_id", F.posexplode_outer("token_ids").alias("pos", "token_id"))
    known = tokens.join(lookup, "token_id", "left").groupBy("output_id").agg(
        F.max(F.col("pos").isNotNull() & F.col("word").isNull()).alias("bad"),
        F.sort_array(F.collect_list(F.when(~F.col("special"), F.struct("pos", "word")))).alias("kept"),
    )
    return known.where("not bad").select(F.concat(F.array(F.lit(BEGIN)), F.col("kept.word"), F.array(F.lit(END))).alias("words"))


def build_lm(texts: DataFrame, order: int = 3, discount: float = 0.5) -> DataFrame:
    """``ord``, ``words``, ``logprob`` and ``backoff`` (both log10, six decimals)
    of every n-gram of ``texts.words`` up to ``order``, and of the unknown word.

    Counts are added up before they are shuffled, and contexts meet their
    n-grams in joins, so a frequent word holds up no task.
    """
    def runs(n: int) -> Column:
        """All runs of n words."""
        starts = F.sequence(F.lit(1), F.size("words") - (n - 1))
        return F.when(F.size("words") >= n, F.transform(starts, lambda at: F.slice("words", at, F.lit(n)))).otherwise(F.array())

    grams = F.flatten(F.array(*[runs(n) for n in range(1, order + 1)]))
    counts = materialize(texts.select(F.explode(grams).alias("words")).groupBy("words").agg(F.count("*").alias("n")).withColumn("ord", F.size("words")))
    total = counts.where((F.col("ord") == 1) & (F.col("words")[0] != BEGIN)).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] + 1

    context = F.slice("words", 1, F.size("words") - 1).alias("context")
    longer = counts.where("ord > 1").select("words", "n", "ord", context)
    followed = materialize(longer.groupBy("context").agg(F.sum("n").alias("followers"), F.count("*").alias("kinds")))
    single = counts.where("ord = 1").select("words", "ord", (F.col("n") / total).alias("p"))
    unknown = texts.sparkSession.createDataFrame([([UNKNOWN], 1, 1 / total)], "words array<string>, ord int, p double")
    several = longer.join(followed, "context").select("words", "ord", ((F.col("n") - discount) / F.col("followers")).alias("p"))
    chances = materialize(single.unionByName(unknown).unionByName(several))

    shorter = chances.select(F.col("words").alias("tail"), F.col("p").alias("lower"))
    tails = chances.where("ord > 1").select(context, F.slice("words", 2, F.size("words") - 1).alias("tail"))
    reached = tails.join(shorter, "tail").groupBy("context").agg(F.sum("lower").alias("reached"))
    weight = discount * F.col("kinds") / F.col("followers") / (1 - F.col("reached"))
    weights = followed.join(reached, "context").select(F.col("context").alias("words"), weight.alias("weight"))
    rounded = lambda value: F.round(F.log10(value), 6) + F.lit(0.0)
    logprob = F.when((F.col("ord") == 1) & (F.col("words")[0] == BEGIN), 0.0).otherwise(rounded(F.col("p")))
    return chances.join(weights, "words", "left").select("ord", "words", logprob.alias("logprob"), F.coalesce(rounded(F.col("weight")), F.lit(0.0)).alias("backoff"))
