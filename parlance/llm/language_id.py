"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlance.llm import text_arrays as T

#: Slots that letter trigrams are hashed into.
GRAMS = 1 << 12
#: Texts turned into dense vectors at once.
ROWS = 512


@dataclass
class LanguageModel:
    """Unit centroids (one row each), their languages, and gram weights."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray


def _vectors(column: pa.Array, weights: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of (first row, trigram vectors): counts, or with ``weights``
    damped counts times weight, at unit length. Blank runs do not count."""
    for first, last, data, offsets in T.text_blocks(column, rows=ROWS):
        grams = T.letter_grams(data, offsets, 3)
        slots = (grams * np.uint32(0x9E3779B1)) >> np.uint32(20)
        owner = np.repeat(np.arange(last - first), np.diff(offsets))
        keep = (grams & np.uint32(0x3FF)) != 0
        flat = np.bincount(owner[keep] * GRAMS + slots[keep], minlength=(last - first) * GRAMS)
        found = flat.reshape(last - first, GRAMS)
        if weights is None:
            yield first, found
            continue
        found = np.log1p(found.astype(np.float32)) * weights
        yield first, found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)


def train_languages(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", *, sample: int = 600, clusters: int = 4
) -> LanguageModel:
    """Learn centroids from labelled texts.

    Gram weights (inverse document frequency) come from all rows; about
    ``sample`` rows of each language, chosen by a hash of the text, are
    clustered by cosine into up to ``clusters`` centroids, one task for each
    language. Rows with a null text or language are left out. No rows give a
    model that knows no language.
    """
    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang")).where("text is not null and lang is not null")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(GRAMS, dtype=np.int64), 0
        for batch in batches:
            texts += batch.num_rows
            for _, found in _vectors(batch.column(0)):
                total += (found > 0).sum(axis=0)
        grams = np.append(np.flatnonzero(total), -1)
        yield pa.RecordBatch.from_arrays([pa.array(grams.astype(np.int32)), pa.array(np.append(total[grams[:-1]], texts))], ["gram", "n"])

    held = rows.select("text").mapInArrow(frequencies, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas().set_index("gram")["n"]
    texts = int(held.get(-1, 0))
    counts = held.reindex(range(GRAMS), fill_value=0).to_numpy()
    weights = np.log((1 + texts) / (1 + counts)).astype(np.float32) + 0.1

    def cluster(group: pd.DataFrame) -> pd.DataFrame:
        found = np.concatenate([v for _, v in _vectors(pa.array(group["text"].sort_values(), pa.string()), weights)])
        centres = found[np.linspace(0, len(found) - 1, min(clusters, len(found))).astype(int)]
        for _ in range(8):
            nearest = (found @ centres.T).argmax(axis=1)
            sums = np.stack([found[nearest == k].sum(axis=0) for k in range(len(centres))])
            sums = sums[np.linalg.norm(sums, axis=1) > 0]
            centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": list(centres)}) if len(centres) else pd.DataFrame({"lang": [], "centroid": []})

    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, GRAMS), dtype=np.float32), weights)
    share = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000.0
    wanted = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))])
    chosen = rows.where(share < F.element_at(wanted, F.col("lang")))
    centroids = chosen.groupBy("lang").applyInPandas(cluster, "lang string, centroid array<float>").toPandas().sort_values("lang", kind="stable")
    vectors = np.array([*centroids["centroid"]], dtype=np.float32).reshape(-1, GRAMS)
    return LanguageModel(centroids["lang"].tolist(), vectors, weights)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", *, min_similarity: float = 0.05) -> DataFrame:
    """Rows of ``docs`` with ``lang_pred``, ``lang_score`` and ``lang_rejected``.

    The language is that of the nearest centroid by cosine, and the score is
    this cosine, 0 to 1. A text is rejected if no centroid is nearer than
    ``min_similarity``. A null text or one without a letter is ``und`` with
    score 0 and rejected, and so is every text if the model knows no language.
    Columns of the same names in ``docs`` are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score", "lang_rejected")
    names = np.array([*model.languages, "und"], dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(text_col)
            best, score = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
            for first, found in _vectors(column, model.weights) if len(names) > 1 else ():
                near = found @ model.centroids.T
                rows = slice(first, first + len(found))
                best[rows], score[rows] = near.argmax(axis=1), near.max(axis=1)
            plain = pc.fill_null(pc.match_substring_regex(column, "[A-Za-z]"), False).to_numpy(zero_copy_only=False)
            for row in np.flatnonzero(~plain):
                if not any(c.isalpha() for c in column[row].as_py() or ""):
                    best[row], score[row] = len(names) - 1, 0
            yield T.with_columns(
                batch, lang_pred=pa.array(names[best], pa.string()), lang_score=pa.array(np.clip(score, 0, 1)),
                lang_rejected=pa.array((best == len(names) - 1) | (score < min_similarity)),
            )

    return docs.mapInArrow(run, T.schema_with(docs, lang_pred="string", lang_score="double", lang_rejected="boolean"))
