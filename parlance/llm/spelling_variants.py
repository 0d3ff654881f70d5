"""Words of a corpus that differ from a much more frequent one in one letter."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlance.session import materialize

#: A run of letters, Latin-1 ones included.
WORD = re.compile(r"[A-Za-z\u00C0-\u00FF]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Distinct words that a task counts before it passes them on.
COUNTED = 500_000
#: Words of one bucket that are compared at a time; larger buckets are dealt over blocks.
BLOCK = 4096


def count_words(docs: DataFrame, text_col: str = "text", *, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n`` for all runs of letters of at least ``min_length``
    letters, A-Z as a-z, that occur ``min_count`` times over all texts. A null
    text has none. Tasks count their own words first, so a frequent one sends
    few rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([w.translate(LOWER) for w in counts], pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update([w for w in WORD.findall(text or "") if len(w) >= min_length])
                if len(counts) > COUNTED:
                    yield rows()
                    counts.clear()
        yield rows()

    counted = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words that differ by one letter put in, left out
    or replaced, in both directions: ``word``, ``n``, ``near``, ``near_n``.

    ``words`` has one row for each ``word`` with its count ``n``. With one
    error, either the first or the second half of two words is the same, so
    words meet in buckets by half and length. A bucket of more than ``BLOCK``
    words is dealt over blocks, and each task holds two of them at most.
    """
    words = words.select("word", "n").where("word is not null")
    size = F.char_length("word")
    shorter = F.explode(F.array(size - 1, size)).alias("size")  # length of the shorter word of a pair
    half = F.floor(F.col("size") / 2).cast("int")
    sides = F.explode(F.array(F.struct(F.lit(0).alias("side"), F.substring("word", F.lit(1), half).alias("half")), F.struct(F.lit(1).alias("side"), F.expr("right(word, size - cast(floor(size / 2) as int))").alias("half"))))
    keyed = words.select("word", "n", shorter).where("size >= 0").select("word", "n", "size", sides.alias("key")).select("word", "n", "size", "key.*")
    bucket = ["size", "side", "half"]
    full = keyed.groupBy(*bucket).agg(F.count("*").alias("held")).where("held > 1").withColumn("blocks", F.ceil(F.col("held") / BLOCK).cast("int"))
    dealt = keyed.join(full, bucket).withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = dealt.select("word", "n", *bucket, "block", other)
    group = [*bucket, "low", "high"]
    dealt = dealt.select("word", "n", *bucket, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), F.col("block"))
    sorted_groups = dealt.repartition(*group).sortWithinPartitions(*group, "word")
    return sorted_groups.mapInArrow(_compare_groups, "word string, n long, near string, near_n long")


def _compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("size", "side", "half", "low", "high")
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in (*names, "word", "n", "block"))))
    found: list[tuple[str, int, str, int]] = []
    for (size, side, _, low, high), group in groupby(rows, key=lambda row: row[:5]):
        members = [row[5:] for row in group]
        indexed = [m for m in members if m[2] == high]
        asking = [m for m in members if m[2] == low]
        index = PositionIndex([m[0] for m in indexed])
        for word, n, _ in asking:
            for k in index.near(word):
                near, near_n, _ = indexed[k]
                once = min(len(word), len(near)) == size and (low < high or word < near)
                if once and (side == 0 or word[: size // 2] != near[: size // 2]):
                    found += [(word, n, near, near_n), (near, near_n, word, n)]
        if len(found) > 50_000:
            yield _pairs(found)
            found = []
    yield _pairs(found)


def _pairs(found: list[tuple[str, int, str, int]]) -> pa.RecordBatch:
    kinds = (pa.string(), pa.int64(), pa.string(), pa.int64())
    columns = zip(*found) if found else ((),) * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["word", "n", "near", "near_n"])


class PositionIndex:
    """Bit sets over a list of words: for each place and letter, the words that
    have this letter there, and for each length the words that end there."""

    def __init__(self, words: list[str]):
        at: dict[tuple[int, str], bytearray] = {}
        ends: dict[int, bytearray] = {}
        width = (len(words) + 7) // 8
        for k, word in enumerate(words):
            byte, bit = k >> 3, 1 << (k & 7)
            for place in enumerate(word):
                at.setdefault(place, bytearray(width))[byte] |= bit
            ends.setdefault(len(word), bytearray(width))[byte] |= bit
        self.at = {place: int.from_bytes(bits, "little") for place, bits in at.items()}
        self.ends = {length: int.from_bytes(bits, "little") for length, bits in ends.items()}
        self.all = (1 << len(words)) - 1

    def near(self, word: str) -> list[int]:
        """Places in the list of all words with exactly one error.

        Letter by letter, five sets move along together: words without an
        error so far, with one letter replaced, with one more than ``word``
        (compared one place later), with one less (one place earlier). A word
        that equals ``word`` has no error and is never among them.
        """
        exact, replaced, longer, shorter = self.all, 0, 0, 0
        at = self.at.get
        for place, letter in enumerate(word):
            here = at((place, letter), 0)
            longer = (longer | exact) & at((place + 1, letter), 0)
            shorter = shorter & at((place - 1, letter), 0) | exact
            replaced = replaced & here | exact & ~here
            exact &= here
            if not (exact or replaced or longer or shorter):
                return []
        size = len(word)
        ends = self.ends.get
        hits = replaced & ends(size, 0) | (longer | exact) & ends(size + 1, 0) | shorter & ends(size - 1, 0)
        found = []
        while hits:
            low = hits & -hits
            found.append(low.bit_length() - 1)
            hits ^= low
        return found


def group_variants(words: DataFrame, *, ratio: int = 5) -> DataFrame:
    """Frequent forms of the words in ``words`` (``word``, count ``n``).

    A word's form is the near word (see ``near_words``) with the largest count,
    of equal ones the first in code-point order, if it occurs at least
    ``ratio`` (two or more) times as often; its root is found by following forms to the last.
    Returns one row per word: ``word``, ``form`` (null if none), ``root`` (the
    word itself if none), ``n``, ``n_near`` and ``form_n``.

    Counts grow by ``ratio`` with every form, so a chain has few of them and a
    fixed number of joins, each doubling the steps taken, reaches every root.
    """
    words = materialize(words.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    nearest = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = words.join(nearest, "word", "left")
    enough = -F.col("best.less") >= ratio * F.col("n")
    known = joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("best.near")).alias("form"), F.when(enough, -F.col("best.less")).alias("form_n"))
    known = materialize(known)

    roots = known.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(63 / math.log2(ratio) + 1))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
