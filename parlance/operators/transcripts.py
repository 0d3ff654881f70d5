"""Recogniser results: merge, tag, clean, decode token ids, compare models.

Three recognisers write results: ``asr-tagged`` returns text with rich tags
(language, emotion, event), ``asr-large`` and ``asr-yue`` return token ids.
Result rows can be written twice (exact copies) and the same audio file can
be transcribed more than once; the first result written is the one kept,
because a finished file is skipped and never rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parlance.functions.text import LANGUAGE_PRIORITY, language_tag, strip_rich_tags

TAGGED_MODEL = "asr-tagged"
TOKEN_MODELS = ("asr-large", "asr-yue")
# The vocabulary is shipped to every task as one map when it has at most
# this many entries; larger vocabularies are joined by a shuffle instead.
VOCAB_BROADCAST_MAX_ROWS = 2_000_000


def unique_outputs(asr_outputs: DataFrame) -> DataFrame:
    """Rows repeated with the same output_id are copies: keep one."""
    return asr_outputs.dropDuplicates(["output_id"])


def results_upsert(asr_outputs: DataFrame) -> DataFrame:
    """One result per (model, audio_file): the earliest written, ties by output_id."""
    first = F.min(
        F.struct("written_at", "output_id", "raw_text", "token_ids")
    )
    merged = asr_outputs.groupBy("model", "audio_file").agg(first.alias("r"))
    return merged.select(
        "model",
        "audio_file",
        F.col("r.output_id").alias("output_id"),
        F.col("r.written_at").alias("written_at"),
        F.col("r.raw_text").alias("raw_text"),
        F.col("r.token_ids").alias("token_ids"),
    )


def lang_tag_priority(asr_outputs: DataFrame, languages=LANGUAGE_PRIORITY) -> DataFrame:
    rows = unique_outputs(asr_outputs.where(F.col("raw_text").isNotNull()))
    return rows.select("output_id", language_tag(F.col("raw_text"), languages).alias("lang"))


def strip_tags(asr_outputs: DataFrame) -> DataFrame:
    rows = unique_outputs(asr_outputs.where(F.col("raw_text").isNotNull()))
    return rows.select("output_id", strip_rich_tags(F.col("raw_text")).alias("text"))


def tagged_asr_results(upserted: DataFrame) -> DataFrame:
    """Results of the tagged recogniser: key, language and clean text."""
    rows = upserted.where(F.col("model") == TAGGED_MODEL)
    return rows.select(
        F.col("audio_file").alias("key"),
        language_tag(F.col("raw_text")).alias("lang"),
        strip_rich_tags(F.col("raw_text")).alias("text"),
    )


def decode_tokens(rows: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(output_id, audio_file, model, text, bad_ids)`` of every row:
    ``text`` = non-special pieces in order, ``bad_ids`` = ids not in vocab.

    Token ids are exploded with their positions (the outer form, so a row
    with no ids still yields one row) and looked up by an equi-join; the
    vocabulary is broadcast only after its size is checked to be under
    ``VOCAB_BROADCAST_MAX_ROWS``, otherwise the join is left to a shuffle.
    Each result is regrouped by output_id (one token sequence per group),
    carrying its file and model, so the rows are read once.
    """
    size = vocab.limit(VOCAB_BROADCAST_MAX_ROWS + 1).count()
    lookup = vocab.select("token_id", "piece", "special")
    if size <= VOCAB_BROADCAST_MAX_ROWS:
        lookup = F.broadcast(lookup)
    exploded = rows.select(
        "output_id", "audio_file", "model", F.posexplode_outer("token_ids").alias("pos", "token_id")
    )
    looked = exploded.join(lookup, "token_id", "left")
    token = F.when(F.col("pos").isNotNull(), F.struct("pos", "token_id", "piece", "special"))
    per_row = looked.groupBy("output_id").agg(
        F.first("audio_file").alias("audio_file"),
        F.first("model").alias("model"),
        F.sort_array(F.collect_list(token)).alias("_seq"),
    )
    bad = F.transform(F.filter("_seq", lambda e: e["piece"].isNull()), lambda e: e["token_id"])
    text = F.array_join(
        F.transform(
            F.filter("_seq", lambda e: e["piece"].isNotNull() & ~e["special"]), lambda e: e["piece"]
        ),
        "",
    )
    return per_row.select("output_id", "audio_file", "model", text.alias("text"), bad.alias("bad_ids"))


def _token_rows(asr_outputs: DataFrame) -> DataFrame:
    return unique_outputs(asr_outputs.where(F.col("token_ids").isNotNull()))


def detokenize(asr_outputs: DataFrame, vocab: DataFrame) -> DataFrame:
    decoded = decode_tokens(_token_rows(asr_outputs), vocab)
    return decoded.where(F.size("bad_ids") == 0).select("output_id", "text")


def token_quarantine(asr_outputs: DataFrame, vocab: DataFrame) -> DataFrame:
    decoded = decode_tokens(_token_rows(asr_outputs), vocab)
    return decoded.where(F.size("bad_ids") > 0).select(
        "output_id", "audio_file", "model", "bad_ids"
    )


def token_asr_results(upserted: DataFrame, vocab: DataFrame) -> DataFrame:
    """Transcriptions of the token-based recognisers, undecodable rows left out."""
    rows = upserted.where(F.col("model").isin(*TOKEN_MODELS) & F.col("token_ids").isNotNull())
    decoded = decode_tokens(rows, vocab)
    return decoded.where(F.size("bad_ids") == 0).select(
        "model", "audio_file", F.col("text").alias("transcription")
    )


def transcripts_wide(tagged: DataFrame, token_results: DataFrame) -> DataFrame:
    """The three recognisers' transcripts side by side, one row per audio file."""
    long = tagged.select(
        F.col("key").alias("audio_file"), F.lit(TAGGED_MODEL).alias("model"), "lang", "text"
    ).unionByName(
        token_results.select(
            "audio_file", "model", F.lit(None).cast("string").alias("lang"),
            F.col("transcription").alias("text"),
        )
    )

    def pick(model: str, col: str):
        return F.max(F.when(F.col("model") == model, F.col(col)))

    wide = long.groupBy("audio_file").agg(
        pick(TAGGED_MODEL, "lang").alias("tagged_lang"),
        pick(TAGGED_MODEL, "text").alias("tagged_text"),
        pick("asr-large", "text").alias("large_text"),
        pick("asr-yue", "text").alias("yue_text"),
    )
    n = sum(
        F.when(F.col(c).isNotNull(), 1).otherwise(0)
        for c in ("tagged_text", "large_text", "yue_text")
    )
    return wide.withColumn("n_models", n.cast("int"))


def checkpoint_marks(asr_outputs: DataFrame, n: int = 100) -> DataFrame:
    """Per model and clock hour: does a periodic save fire every ``n`` results?

    ``as_written`` fires only on an exact multiple of the running total;
    ``crossed`` fires whenever the total passes a multiple. The running sum
    is over hours (one row per model and hour), never over result rows.
    """
    hourly = (
        unique_outputs(asr_outputs)
        .groupBy("model", F.date_trunc("hour", "written_at").alias("hour"))
        .agg(F.count(F.lit(1)).alias("added"))
    )
    upto = Window.partitionBy("model").orderBy("hour").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_cum = hourly.withColumn("cum", F.sum("added").over(upto))
    cum, added = F.col("cum"), F.col("added")
    return with_cum.select(
        "model",
        F.col("hour").cast("timestamp_ntz").alias("hour"),
        added.cast("bigint").alias("added"),
        cum.cast("bigint").alias("cum"),
        ((cum > 0) & (cum % n == 0)).alias("as_written"),
        (F.floor(cum / n) > F.floor((cum - added) / n)).alias("crossed"),
    )


# Decoder start of the token recognisers (multilingual tokenizer layout):
# start of transcript, transcribe task, no-timestamps.
START_OF_TRANSCRIPT = 50258
TRANSCRIBE = 50359
NO_TIMESTAMPS = 50363


def decoder_prompt_ids(asr_outputs: DataFrame, prompts: DataFrame) -> DataFrame:
    """Decoder input ids of every token-model result row:
    [start, language, transcribe, no-timestamps] ++ prompt text ++ [blank].

    ``prompts`` has one row per model: the forced ``language_id``, the spoken
    prompt's ``text_ids``, and ``blank_id``, null for a model without prompt.
    """
    rows = unique_outputs(asr_outputs.where(F.col("token_ids").isNotNull()))
    return rows.join(prompts, "model").select("output_id", "model", "audio_file", decoder_start().alias("decoder_input_ids"))


def decoder_start() -> Column:
    """The ids that a decoder starts from, of a row of the prompts table."""
    start = F.array(F.lit(START_OF_TRANSCRIPT), F.col("language_id"), F.lit(TRANSCRIBE), F.lit(NO_TIMESTAMPS))
    return F.concat(start, "text_ids", F.array_compact(F.array("blank_id")))


#: Recognisers in order of preference, with their columns of ``transcripts_wide``.
WIDE_TEXTS = {"asr-large": "large_text", "asr-yue": "yue_text", TAGGED_MODEL: "tagged_text"}


def transcript_consensus(wide: DataFrame) -> DataFrame:
    """Per audio file, the transcript that differs least from the others.

    The difference of two texts is their edit distance in characters divided by
    the length of the longer, with white space left out and A-Z in lower case.
    ``difference`` is the mean over the other texts, null if there are none;
    files without any text are left out. Ties go to the preferred recogniser.
    """
    capitals, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    plain = {c: F.translate(F.regexp_replace(c, r"\p{IsWhite_Space}+", ""), capitals, small).alias(c) for c in WIDE_TEXTS.values()}
    step = wide.select("audio_file", F.struct(*[F.col(c) for c in plain]).alias("own"), *plain.values())

    def apart(a: str, b: str) -> Column:
        longer = F.greatest(F.char_length(a), F.char_length(b))
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        return F.when(both, F.when(longer == 0, 0.0).otherwise(F.levenshtein(a, b) / longer))

    names = list(plain)
    pairs = {frozenset((a, b)): f"{a}-{b}" for k, a in enumerate(names) for b in names[k + 1 :]}
    step = step.select("audio_file", "own", *[apart(*name.split("-")).alias(name) for name in pairs.values()])
    ranked = []
    for rank, (model, text) in enumerate(WIDE_TEXTS.items()):
        others = F.array_compact(F.array(*[F.col(f"`{pairs[frozenset((text, o))]}`") for o in names if o != text]))
        total = F.aggregate(others, F.lit(0.0), lambda s, d: s + d)
        mean = F.when(F.size(others) > 0, total / F.size(others))
        choice = F.struct(mean.alias("difference"), F.lit(rank).alias("rank"), F.lit(model).alias("model"), F.col(f"own.{text}").alias("text"))
        ranked.append(F.when(F.col(f"own.{text}").isNotNull(), choice))
    texts = F.array_compact(F.array(*ranked))
    best = step.select("audio_file", F.size(texts).alias("n_models"), F.array_min(texts).alias("best")).where("n_models > 0")
    return best.select("audio_file", "best.model", "best.text", "best.difference", "n_models")
