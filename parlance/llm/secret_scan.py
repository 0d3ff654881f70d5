"""Find secrets in texts by patterns and by how random a string looks."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlance.llm.arrays import bind, number_table, running_sums

#: Kinds of secrets: pattern, the group whose length counts, and its least length.
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Strings that the Markov models judge, and their alphabet.
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"


def _spans(text: Column, pattern: str, kind: str, keep: Callable[[Column], Column]) -> Column:
    """Matches that ``keep`` accepts as (start, end, kind), in characters.
    Lengths of the texts between matches and of the matches, summed up, give
    the places."""

    def place(hits: Column) -> Column:
        sizes = F.flatten(F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits)), hits, lambda g, h: F.array(F.char_length(g), F.char_length(h))))
        every = bind(running_sums(sizes), lambda ends: F.transform(hits, lambda h, k: F.struct(
            F.get(ends, 2 * k).alias("start"), F.get(ends, 2 * k + 1).alias("end"), F.lit(kind).alias("kind"), keep(h).alias("kept"))))
        return F.transform(F.filter(every, lambda s: s["kept"]), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))

    found = F.when(text.rlike(pattern), bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place))
    return F.coalesce(found, F.array().cast("array<struct<start:int,end:int,kind:string>>"))


def _letters(text: Column) -> Column:
    """Places of a string's characters in the alphabet, from 0."""
    places = [ALPHABET.find(chr(c)) for c in range(128)]
    return F.transform(F.split(text, ""), lambda c: F.get(number_table(places), F.ascii(c)))


def labelled_strings(docs: DataFrame, text_col: str = "text", *, rows: int = 4_000) -> DataFrame:
    """Training samples ``(string, random)`` from about ``rows`` texts chosen
    by a hash. Ordinary strings are their words, identifiers and numbers outside
    the patterns' matches. Random ones are hashes of the same strings, written
    in base 64 and base 16."""
    texts = docs.select(F.col(text_col).cast("string").alias("text")).where("text is not null")
    share = rows / max(texts.count(), 1)
    chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    ordinary = F.col("text")
    for pattern, _, _ in PATTERNS.values():
        ordinary = F.regexp_replace(ordinary, pattern, " ")
    words = chosen.select(F.explode(F.regexp_extract_all(ordinary, F.lit(r"[A-Za-z0-9_-]{6,}"), F.lit(0))).alias("word")).distinct()
    digest = F.sha2("word", 256)
    strings = F.posexplode(F.array("word", F.base64(F.unhex(digest)), digest)).alias("way", "string")
    return words.select(strings).select("string", (F.col("way") > 0).alias("random"))


def train_markov(samples: DataFrame, *, weight: float = 10.0) -> list[int]:
    """Log-likelihood ratio, random against ordinary, of each character after
    each other one, in thousandths. Every count is smoothed by ``weight``
    characters as frequent as they are in all strings of their kind, so that a
    rare pair of common characters and one of rare characters differ. Without
    samples all ratios are 0. The table has a fixed size."""
    letters = samples.where("string is not null and random is not null").select("random", _letters(F.col("string")).alias("c"))
    steps = bind(F.col("c"), lambda c: F.transform(c, lambda a, k: a * len(ALPHABET) + F.get(c, k + 1)))
    pairs = letters.select("random", F.explode(steps).alias("pair"))
    counts = {(r.random, r.pair): r["count"] for r in pairs.where("pair >= 0").groupBy("random", "pair").count().collect()}
    size, chances = len(ALPHABET), {}
    for kind in (True, False):
        table = [[counts.get((kind, a * size + b), 0) for b in range(size)] for a in range(size)]
        each = [sum(row[b] for row in table) + 1 for b in range(size)]
        chances[kind] = [(n + weight * each[b] / sum(each)) / (sum(row) + weight) for row in table for b, n in enumerate(row)]
    return [round(1000 * math.log(random / plain)) for random, plain in zip(chances[True], chances[False])]


def find_secrets(docs: DataFrame, ratios: list[int], text_col: str = "text", *, least_ratio: float = 1.0) -> DataFrame:
    """Rows of ``docs`` with ``secrets``: an array of (start, end, kind),
    ordered by start and then kind: assign, access, hex, random.

    Starts and ends count characters. The first three kinds are the patterns'
    matches of sufficient length. ``random`` are other strings of 16 and more
    characters whose mean log-likelihood ratio reaches ``least_ratio`` and
    that touch no pattern's match. Null and empty texts have no secrets. A
    column named ``secrets`` in ``docs`` is replaced.
    """
    docs = docs.drop("secrets")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    base = []
    for kind, (pattern, group, least) in PATTERNS.items():
        long_enough = lambda hit, p=pattern, g=group, n=least: F.char_length(F.regexp_extract(hit, p, g)) >= n
        base.append(_spans(text, pattern, kind, long_enough))

    def looks_random(hit: Column) -> Column:
        pairs = bind(_letters(hit), lambda c: F.transform(F.slice(c, F.lit(1), F.size(c) - 1), lambda a, k: F.get(number_table(ratios), a * len(ALPHABET) + F.get(c, k + 1))))
        return F.aggregate(pairs, F.lit(0).cast("long"), lambda s, v: s + v) >= F.lit(1000 * least_ratio) * (F.char_length(hit) - 1)

    # The given columns travel as one, so that their names are free.
    found = docs.select(F.struct("*").alias("row"), F.concat(*base).alias("base"), _spans(text, CANDIDATE, "random", looks_random).alias("random"))
    apart = bind(F.col("base"), lambda known: F.filter("random", lambda r: ~F.exists(known, lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"]))))
    rank = {kind: k for k, kind in enumerate((*PATTERNS, "random"))}
    ranked = F.transform(F.concat("base", apart), lambda s: F.struct(
        s["start"].alias("start"), F.coalesce(*[F.when(s["kind"] == kind, k) for kind, k in rank.items()]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    ordered = F.transform(F.sort_array(ranked), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return found.select("row", ordered.alias("secrets")).select("row.*", "secrets")
