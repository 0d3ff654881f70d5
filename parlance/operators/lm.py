"""Language-model re-scoring of decoder beams, as joins and array functions.

A decoder step holds, per beam, the prefix decoded so far and the model's
scores for up to 64 candidate tokens. Shallow fusion adds a scaled n-gram
score to the best ``k`` candidates of beams whose prefix contains the start
token. Here:

* top-k, the start gate and de-duplication of candidates are array
  functions inside each row - no shuffle;
* the n-gram score of a (context, word) pair is standard back-off: the
  longest context suffix with an entry wins, plus the back-off weights of
  the longer contexts that missed. Each pair fans out to one row per suffix
  length (at most the model order), joins the model table, and is summed;
* equal (context, word) pairs and equal prefixes are scored once and joined
  back, so shared prefixes cost nothing extra.

Words are single characters whose code point is token id + 100, so model
entries are keyed by integer ids: a word's id is its code point - 100, and
``<s>``, ``</s>`` and ``<unk>`` get negative ids.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlance.session import materialize

START_TOKEN = 50363
TOP_K = 10
ALPHA = 0.25
FUSION_OFFSET = 0.5
LN10 = math.log(10.0)

BOS_ID, EOS_ID, UNK_ID = -1, -2, -3
# Below the id of every word.
NO_WORD = -1_000
_SPECIAL_WORDS = {"<s>": BOS_ID, "</s>": EOS_ID, "<unk>": UNK_ID}
# Unigram sets up to this size are shipped to tasks as a map.
UNIGRAM_BROADCAST_MAX_ROWS = 5_000_000


def word_id(word: Column) -> Column:
    """Integer id of an LM word; null for words that are not one character."""
    expr = F.when(F.char_length(word) == 1, F.ascii(word) - 100)
    for w, i in _SPECIAL_WORDS.items():
        expr = F.when(word == w, F.lit(i)).otherwise(expr)
    return expr.cast("int")


def model_table(entries: DataFrame) -> DataFrame:
    """ARPA entries keyed by ``ids array<int>``; entries with other words dropped."""
    ids = F.transform("words", lambda w: word_id(w))
    keyed = entries.select(ids.alias("ids"), "logprob", "backoff")
    return keyed.where(~F.exists("ids", lambda i: i.isNull()))


def model_order(model: DataFrame) -> int:
    return int(model.agg(F.max(F.size("ids"))).first()[0] or 1)


# --- candidates -------------------------------------------------------------


def best_candidates(steps: DataFrame) -> DataFrame:
    """Per step, each candidate token once with its highest non-NaN score,
    sorted by score descending then token; in ``cands array<struct>``.

    Sorting is ``sort_array`` on the natural order of structs (no comparator
    lambda, so it is generated code), and each intermediate array is its own
    column so it is computed once per row, not once per element inside the
    next lambda.
    """
    pairs = F.arrays_zip(
        F.col("cand_tokens").alias("token"), F.col("cand_scores").alias("score")
    )
    finite = F.filter(pairs, lambda p: ~F.isnan(p["score"]) & p["score"].isNotNull())
    by_token = F.sort_array(
        F.transform(finite, lambda p: F.struct(p["token"].alias("token"), (-p["score"]).alias("ns")))
    )
    uniq = F.filter(
        "_by_token",
        lambda x, i: (i == 0) | (F.get(F.col("_by_token"), i - 1)["token"] != x["token"]),
    )
    ranked = F.sort_array(
        F.transform("_uniq", lambda x: F.struct(x["ns"].alias("ns"), x["token"].alias("token")))
    )
    cands = F.transform(
        "_ranked", lambda x: F.struct(x["token"].alias("token"), (-x["ns"]).alias("score"))
    )
    return (
        steps.withColumn("_by_token", by_token)
        .withColumn("_uniq", uniq)
        .withColumn("_ranked", ranked)
        .withColumn("cands", cands)
        .drop("_by_token", "_uniq", "_ranked")
    )


def lm_topk_candidates(steps: DataFrame, k: int = TOP_K) -> DataFrame:
    """Best ``k`` tokens per step by model score (NaN never chosen)."""
    top = best_candidates(steps).select("step_id", F.slice("cands", 1, k).alias("top"))
    # The outer form: a plain explode makes the optimizer infer a
    # ``size(top) > 0`` filter and push it below the projections, which
    # copies the whole candidate ranking into that filter a second time.
    exploded = top.select("step_id", F.posexplode_outer("top").alias("pos", "c"))
    return exploded.where(F.col("c").isNotNull()).select(
        "step_id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("c.token").cast("int").alias("token"),
        F.col("c.score").cast("float").alias("score"),
    )


def lm_start_gate(steps: DataFrame, start: int = START_TOKEN) -> DataFrame:
    """``gated`` and ``context`` (tokens after the first start token)."""
    p = F.array_position("prefix_ids", start)
    gated = (p > 0) & (F.size("prefix_ids") > p)
    context = F.when(gated, F.slice("prefix_ids", p + 1, F.size("prefix_ids") - p)).otherwise(
        F.array().cast("array<int>")
    )
    return steps.select("step_id", gated.alias("gated"), context.cast("array<int>").alias("context"))


# --- back-off scoring ---------------------------------------------------------


def _known_words(model: DataFrame) -> DataFrame:
    return model.where(F.size("ids") == 1).select(F.get("ids", 0).alias("w"))


def _known_table(model: DataFrame) -> DataFrame:
    """Known word ids with a ``_hit`` flag, broadcast when the unigram set is
    at most ``UNIGRAM_BROADCAST_MAX_ROWS`` (checked), else joined by shuffle.

    A hash join, not a map column: a Spark map lookup scans its keys, which
    for a large vocabulary costs a scan per looked-up word.
    """
    known = _known_words(model).withColumn("_hit", F.lit(True))
    n = known.limit(UNIGRAM_BROADCAST_MAX_ROWS + 1).count()
    return F.broadcast(known) if n <= UNIGRAM_BROADCAST_MAX_ROWS else known


def map_unknown(
    df: DataFrame, model: DataFrame, col: str, is_array: bool, key: str | None = None
) -> DataFrame:
    """Replace ids that are not model unigrams by ``<unk>`` in column ``col``.

    For an array column, ``key`` must identify rows uniquely: the elements are
    exploded with their positions, looked up, and put back in order per key.
    """
    known = _known_table(model).withColumnRenamed("w", "_w")
    if not is_array:
        out = df.join(known, df[col] == known["_w"], "left")
        return out.withColumn(
            col, F.when(F.col("_hit"), F.col(col)).otherwise(F.lit(UNK_ID)).cast("int")
        ).drop("_w", "_hit")
    ex = df.select(key, F.posexplode(col).alias("_p", "_x"))
    fixed = ex.join(known, ex["_x"] == known["_w"], "left").select(
        key,
        F.struct("_p", F.when(F.col("_hit"), F.col("_x")).otherwise(F.lit(UNK_ID)).alias("w")).alias("e"),
    )
    back = fixed.groupBy(key).agg(F.sort_array(F.collect_list("e")).alias("_e"))
    out = df.join(back, key, "left").withColumn(
        col, F.coalesce(F.transform("_e", lambda e: e["w"]), F.array().cast("array<int>"))
    )
    return out.drop("_e")


def lookup_context(history: Column, order: int) -> Column:
    """Last ``order - 1`` ids of a history (already starting with ``<s>``)."""
    keep = order - 1
    if keep <= 0:
        return F.array().cast("array<int>")
    start = F.greatest(F.size(history) - keep + 1, F.lit(1))
    return F.slice(history, start, F.least(F.size(history), F.lit(keep)))


def score_pairs(pairs: DataFrame, model: DataFrame) -> DataFrame:
    """Back-off log10 score ``lm`` of distinct ``(ctx array<int>, w int)`` pairs.

    ``ctx`` is the lookup context, ``w`` a known word or ``<unk>``.
    score = logprob(longest suffix s of ctx with entry s+[w])
            + sum of backoff(s') over the longer suffixes s' of ctx.
    """
    distinct = pairs.select("ctx", "w").distinct()
    sfx = distinct.select(
        "ctx",
        "w",
        F.explode(F.sequence(F.lit(0), F.size("ctx"))).alias("k"),
    ).withColumn("s", F.slice("ctx", F.size("ctx") - F.col("k") + 1, F.col("k")))
    sfx = sfx.withColumn(
        "s", F.when(F.col("k") == 0, F.array().cast("array<int>")).otherwise(F.col("s"))
    )
    probs = model.select(F.col("ids").alias("_gram"), F.col("logprob").alias("lp"))
    backs = model.select(F.col("ids").alias("_back"), F.col("backoff").alias("bo"))
    with_lp = sfx.withColumn("_gram", F.concat("s", F.array("w"))).join(probs, "_gram", "left")
    # An empty suffix has no back-off weight. Its key matches no entry and
    # differs from pair to pair, so that these rows spread over all tasks.
    nothing = F.array(F.lit(NO_WORD), F.hash("ctx", "w"))
    with_bo = with_lp.withColumn("_back", F.when(F.col("k") == 0, nothing).otherwise(F.col("s"))).join(backs, "_back", "left")
    per_pair = with_bo.groupBy("ctx", "w").agg(
        F.collect_list(F.struct("k", "lp", "bo")).alias("sx")
    )
    km = F.array_max(F.transform(F.filter("sx", lambda e: e["lp"].isNotNull()), lambda e: e["k"]))
    lp = F.aggregate(
        F.filter("sx", lambda e: e["k"] == F.col("_km")), F.lit(None).cast("double"),
        lambda acc, e: e["lp"],
    )
    bo = F.aggregate(
        F.filter("sx", lambda e: (e["k"] > F.col("_km")) & (e["k"] > 0)),
        F.lit(0.0),
        lambda acc, e: acc + F.coalesce(e["bo"], F.lit(0.0)),
    )
    return per_pair.withColumn("_km", km).select("ctx", "w", (lp + bo).alias("lm"))


def map_positions(df: DataFrame, model: DataFrame, col: str, width: int) -> DataFrame:
    """Map the elements of a short array ``col`` (at most ``width`` long) to
    ``<unk>`` when they are not model unigrams: one hash join per position,
    so rows are neither exploded nor regrouped. ``width`` is the model order
    minus one, a small bound."""
    if width <= 0:
        return df.withColumn(col, F.array().cast("array<int>"))
    known = _known_table(model)
    out = df
    for j in range(width):
        kj = known.select(F.col("w").alias(f"_w{j}"), F.col("_hit").alias(f"_h{j}"))
        out = out.join(kj, F.get(out[col], j) == kj[f"_w{j}"], "left")
    mapped = F.array(
        *[F.when(F.col(f"_h{j}"), F.get(F.col(col), j)).otherwise(F.lit(UNK_ID)) for j in range(width)]
    )
    helpers = [f"_w{j}" for j in range(width)] + [f"_h{j}" for j in range(width)]
    return out.withColumn(col, F.slice(mapped, 1, F.size(col)).cast("array<int>")).drop(*helpers)


def scoring_rows(
    steps: DataFrame, model: DataFrame, k: int = TOP_K, start: int = START_TOKEN
) -> DataFrame:
    """``(step_id, token, ctx, w)``: the top ``k`` candidates of gated steps
    with the lookup context (last order-1 ids after ``<s>``) and the word,
    unknown ids mapped to ``<unk>``.

    One pass over the steps: gate, context and top k are array functions in
    the row. The result is small (k rows per gated step) and read twice
    (distinct pairs to score, and the join back), so it is written once.
    """
    order = model_order(model)
    p = F.array_position("prefix_ids", start)
    gated = (p > 0) & (F.size("prefix_ids") > p)
    context = F.slice("prefix_ids", p + 1, F.size("prefix_ids") - p)
    ctx = lookup_context(F.concat(F.array(F.lit(BOS_ID)), context), order)
    per_step = (
        best_candidates(steps.where(gated))
        .select("step_id", ctx.cast("array<int>").alias("ctx"), F.slice("cands", 1, k).alias("top"))
    )
    rows = per_step.select("step_id", "ctx", F.posexplode_outer("top").alias("pos", "c")).where(
        F.col("c").isNotNull()
    ).select("step_id", F.col("c.token").cast("int").alias("token"), "ctx")
    rows = map_positions(rows, model, "ctx", order - 1)
    rows = map_unknown(rows.withColumn("w", F.col("token")), model, "w", is_array=False)
    return materialize(rows)


def ngram_backoff_score(
    steps: DataFrame, model: DataFrame, k: int = TOP_K, start: int = START_TOKEN
) -> DataFrame:
    """LM log10 score of each top-k candidate of each gated step."""
    rows = scoring_rows(steps, model, k, start)
    scored = score_pairs(rows.select("ctx", "w"), model)
    return rows.join(scored, ["ctx", "w"]).select("step_id", "token", "lm")


def context_positions(contexts: DataFrame, order: int) -> DataFrame:
    """``(id, ctx, w)`` of every word of a context: the word and the last
    ``order - 1`` words before it. Rows have a fixed width, so their size grows
    with the length of a context and not with its square."""
    words, keep = F.concat(F.array(F.lit(BOS_ID)), "context"), order - 1

    def before(i: Column) -> Column:
        return F.slice(words, F.greatest(i - keep + 1, F.lit(1)), F.least(i, F.lit(keep)))

    places = F.when(F.size("context") > 0, F.sequence(F.lit(1), F.size("context")))
    rows = F.transform(places, lambda i: F.struct(before(i).cast("array<int>").alias("ctx"), F.get(words, i).alias("w")))
    return contexts.select("id", F.explode(rows).alias("x")).select("id", "x.ctx", "x.w")


def _context_scores(contexts: DataFrame, model: DataFrame, order: int) -> DataFrame:
    """``prefix_lm`` of each context ``(id, context)`` with a word. Words after
    the same few words are scored once, in whichever contexts they stand."""
    rows = map_positions(context_positions(contexts, order), model, "ctx", order - 1)
    rows = materialize(map_unknown(rows, model, "w", is_array=False))
    return rows.join(score_pairs(rows, model), ["ctx", "w"]).groupBy("id").agg(F.sum("lm").alias("prefix_lm"))


def prefix_score_dedupe(steps: DataFrame, model: DataFrame, start: int = START_TOKEN) -> DataFrame:
    """Each distinct gated context scored once, with how many steps share it."""
    gate = lm_start_gate(steps, start).where("gated")
    # Distinct contexts with their step counts: far fewer rows than steps. They
    # are written once, which also settles their ids.
    shared = gate.groupBy("context").agg(F.count(F.lit(1)).alias("steps"))
    shared = materialize(shared.withColumn("id", F.monotonically_increasing_id()))
    scores = _context_scores(shared.select("id", "context"), model, model_order(model))
    return shared.join(scores, "id", "left").select("context", F.coalesce("prefix_lm", F.lit(0.0)).alias("prefix_lm"), "steps")


def ngram_prefix_score(steps: DataFrame, model: DataFrame, start: int = START_TOKEN) -> DataFrame:
    """Cumulative LM score of each gated step's context from the sentence start."""
    gate = lm_start_gate(steps, start).where("gated")
    per_ctx = prefix_score_dedupe(steps, model, start).select("context", "prefix_lm")
    return gate.join(per_ctx, "context").select(
        "step_id", F.size("context").cast("int").alias("m"), "prefix_lm"
    )


def lm_shallow_fusion(
    steps: DataFrame,
    model: DataFrame,
    alpha: float = ALPHA,
    k: int = TOP_K,
    start: int = START_TOKEN,
) -> DataFrame:
    """Every candidate's fused score, as the decoder hook computes it.

    Gated steps add ``alpha * lm * ln(10) + 0.5`` to every candidate, with
    ``lm = 0`` outside the top ``k``; other steps keep the model score.
    """
    p = F.array_position("prefix_ids", start)
    gated = (p > 0) & (F.size("prefix_ids") > p)
    best = steps.select("step_id", gated.alias("gated"), F.explode(distinct_candidates(F.col("cand_tokens"), F.col("cand_scores"))).alias("c"))
    best = best.select("step_id", "c.token", "gated", (-F.col("c.less")).alias("score"))
    lm = ngram_backoff_score(steps, model, k, start)
    rows = best.join(lm, ["step_id", "token"], "left")
    lm_val = F.when(F.col("gated"), F.coalesce("lm", F.lit(0.0))).otherwise(F.lit(0.0))
    fused = F.when(
        F.col("gated"), F.col("score") + (F.lit(alpha) * F.col("lm_v") * F.lit(LN10) + FUSION_OFFSET)
    ).otherwise(F.col("score"))
    return rows.withColumn("lm_v", lm_val).select(
        "step_id", "token", "score", F.col("lm_v").alias("lm"), fused.alias("new_score")
    )


def distinct_candidates(tokens: Column, scores: Column) -> Column:
    """The candidates of one row, each token once with its best score, as
    structs of ``token`` and ``less`` (minus the score). A score that is not a
    number counts only if its token has no other."""
    pairs = F.arrays_zip(tokens.alias("token"), scores.alias("score"))
    score = lambda c: c["score"].cast("double")
    ranked = F.sort_array(F.transform(pairs, lambda c: F.struct(c["token"].alias("token"), F.isnan(score(c)).alias("lost"), (-score(c)).alias("less"))))
    # The ranked array is bound to a name, or each element would sort it again.
    firsts = F.transform(F.array(ranked), lambda r: F.filter(r, lambda c, i: (i == 0) | (c["token"] != F.get(r, i - 1)["token"])))
    return F.get(firsts, F.lit(0))


def fused_best_token(fusion: DataFrame) -> DataFrame:
    """Per step, the token chosen after fusion next to the one chosen before."""
    rows = fusion.where(~F.isnan("score") & ~F.isnan("new_score"))
    agg = rows.groupBy("step_id").agg(
        F.max(F.struct("new_score", (-F.col("token")).alias("nt"))).alias("b"),
        F.max(F.struct("score", (-F.col("token")).alias("nt"))).alias("r"),
    )
    best = (-F.col("b.nt")).cast("int")
    raw = (-F.col("r.nt")).cast("int")
    return agg.select(
        "step_id",
        best.alias("best_token"),
        F.col("b.new_score").alias("best_score"),
        raw.alias("raw_token"),
        (best != raw).alias("changed"),
    )
