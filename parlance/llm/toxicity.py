"""Toxicity scores from two letter models, one of each kind of text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlance.llm import text_arrays as T

#: Letters of an n-gram, Kneser-Ney discount, letters of a window, and steps of the stored ratio in one nat.
ORDER, DISCOUNT, WINDOW, STEPS = 5, 0.75, 40, 12


@dataclass
class ToxicityModel:
    """Log-likelihood ratio of every letter 5-gram, and the line that turns a
    text's highest window into a probability."""

    ratios: np.ndarray
    slope: float = 0.0
    offset: float = -np.inf


def _smoothed(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Interpolated Kneser-Ney: discounted counts (contexts x letters), with
    the mass set free going to the shorter context's distribution."""
    total = counts.sum(axis=1, keepdims=True)
    kinds = (counts > 0).sum(axis=1, keepdims=True)
    share = (np.maximum(counts - DISCOUNT, 0) + DISCOUNT * kinds * lower) / np.maximum(total, 1)
    return np.where(total > 0, share, lower).astype(np.float32)


def log_ratios(grams: np.ndarray, counts: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """log P(letter | 4 letters, toxic) - log P(letter | 4 letters, ordinary).

    ``grams`` are sorted 5-grams with one row of ``counts`` (ordinary, toxic)
    each. Four-letter contexts back off to the number of different letters
    seen before a 4-gram in the same class, and these to ``shared``, trigram
    counts of the whole corpus, which both classes have in common.
    """
    letters = np.full((1, 32), 1 / 32, dtype=np.float32)
    one = _smoothed(shared.reshape(-1, 32).sum(axis=0, keepdims=True), letters)
    two = _smoothed(shared.reshape(32, 32, 32).sum(axis=0), one)
    three = _smoothed(shared.reshape(1024, 32), np.tile(two, (32, 1)))
    four = []
    for k in (0, 1):
        before = np.bincount(grams[counts[:, k] > 0] & 0xFFFFF, minlength=1 << 20)
        four.append(_smoothed(before.reshape(-1, 32), np.tile(three, (32, 1))))
    ratios = np.empty((32, 1 << 20), dtype=np.int8)
    for oldest in range(32):
        own = slice(*np.searchsorted(grams, [oldest << 20, (oldest + 1) << 20]))
        logs = []
        for k in (0, 1):
            dense = np.bincount(grams[own] & 0xFFFFF, counts[own, k], minlength=1 << 20)
            logs.append(np.log(_smoothed(dense.reshape(-1, 32), four[k])))
        ratios[oldest] = np.clip(np.rint((logs[1] - logs[0]) * STEPS), -127, 127).ravel()
    return ratios.ravel()


def _highest_windows(column: pa.Array, ratios: np.ndarray) -> np.ndarray:
    """Of each text, the highest mean ratio over ``WINDOW`` neighbouring bytes
    (a shorter text counts as filled up with neutral ones; empty texts 0)."""
    best = np.zeros(len(column))
    for first, last, data, offsets in T.text_blocks(column):
        if not len(data):
            continue
        sums = np.zeros(len(data) + 1, dtype=np.int64)
        np.cumsum(ratios[T.letter_grams(data, offsets, ORDER)], out=sums[1:])
        sizes = np.diff(offsets)
        ends = np.minimum(np.arange(len(data)) + WINDOW, np.repeat(offsets[1:], sizes))
        filled = np.flatnonzero(sizes)
        best[first + filled] = np.maximum.reduceat(sums[ends] - sums[:-1], offsets[:-1][filled])
    return best / (WINDOW * STEPS)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", *, sample: int = 12_000
) -> ToxicityModel:
    """Learn from the rows of ``labels`` (1 toxic, 0 ordinary, null ignored).

    Class counts and the final line come from up to about ``sample`` labelled
    rows of each class, chosen by a hash of the id: three quarters for the
    counts, one for the line, whose offset then moves from the share of toxic
    rows in this sample to that in ``labels``. The shared counts cover every
    text of ``docs``.
    Without labelled rows of both classes every text scores 0.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 15, dtype=np.int64)
        for batch in batches:
            for _, _, data, offsets in T.text_blocks(batch.column(0)):
                total += np.bincount(T.letter_grams(data, offsets, 3), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total).astype(np.int32)), pa.array(total[total > 0])], ["gram", "n"])

    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1) and id is not null")
    sizes = {r["label"]: r["count"] for r in marked.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(1 << 25, dtype=np.int8))
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 40))
    ordinary, toxic = (min(1.0, sample / sizes[label]) for label in (0, 1))
    chosen = marked.where(place < F.when(F.col("label") == 1, toxic).otherwise(ordinary) * (1 << 40)).withColumn("tune", F.pmod(F.xxhash64("id", F.lit("tune")), F.lit(4)) == 0)
    chosen = texts.join(F.broadcast(chosen), "id").select("text", "label", "tune")

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {0: [], 1: []}
        for batch in batches:
            for label in (0, 1):
                own = batch.column(0).filter(pa.array(batch.column(1).to_numpy() == label))
                for _, _, data, offsets in T.text_blocks(own):
                    found[label].append(np.unique(T.letter_grams(data, offsets, ORDER), return_counts=True))
        for label, parts in found.items():
            if parts:
                keys, inverse = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
                n = np.bincount(inverse, np.concatenate([c for _, c in parts])).astype(np.int64)
                none = np.zeros_like(n)
                yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int32)), pa.array([n, none][label]), pa.array([none, n][label])], ["gram", "ordinary", "toxic"])

    counted = chosen.where("not tune").select("text", "label").mapInArrow(grams, "gram int, ordinary long, toxic long")
    counted = counted.groupBy("gram").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).toArrow().sort_by("gram")
    shared = np.zeros(1 << 15)
    whole = texts.select("text").mapInArrow(trigrams, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    shared[whole["gram"].to_numpy()] = whole["n"].to_numpy()
    ratios = log_ratios(counted["gram"].to_numpy().astype(np.int64), np.stack([counted["ordinary"].to_numpy(), counted["toxic"].to_numpy()], axis=1), shared)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_highest_windows(batch.column(0), ratios)), batch.column(1)], ["height", "label"])

    tuned = chosen.where("tune").select("text", "label").mapInArrow(windows, "height double, label int").toArrow()
    slope, offset = _fit_line(tuned["height"].to_numpy(), tuned["label"].to_numpy())
    return ToxicityModel(ratios, slope, offset - float(np.log(toxic / ordinary)))


def _fit_line(height: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one feature by Newton's method."""
    if len(set(label.tolist())) < 2:
        return 1.0, 0.0
    centre, spread = height.mean(), height.std() + 1e-9
    x = np.stack([(height - centre) / spread, np.ones(len(height))], axis=1)
    line = np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        line += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(2), x.T @ (label - p) - 0.1 * line)
    return float(line[0] / spread), float(line[1] - line[0] * centre / spread)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` with ``toxicity``, 0 to 1: how likely the text is
    toxic by its most toxic window. Null texts count as empty and score as
    neutral ones. A column of this name in ``docs`` is replaced."""
    docs = docs.drop("toxicity")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            line = model.slope * _highest_windows(batch.column(text_col), model.ratios) + model.offset
            with np.errstate(over="ignore"):
                yield T.with_columns(batch, toxicity=pa.array(1 / (1 + np.exp(-line))))

    return docs.mapInArrow(run, T.schema_with(docs, toxicity="double"))
