"""Find documents that contain test items, by ranked retrieval and a check."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlance.llm import text_arrays as T

#: BM25's term saturation and length weight.
K1, B = 1.2, 0.75
#: Items whose bounds are held together, and words of a shingle in the check.
BLOCK, SHINGLE = 8, 5
#: Share of the answer's words that a passage has to hold.
ANSWER_WORDS = 0.5


class ItemIndex:
    """BM25 inverted index of test items for long streams of passages.

    Weights are divided by the item's own total, so a score is the share of
    an item's weight that a passage holds. The most common words together
    stay under half the threshold in every item; they alone cannot reach it,
    so only rarer words open candidates. For these, each block of items keeps
    its largest weight per word. A block is scored only if these maxima and
    the most its common words can add reach the threshold.
    """

    def __init__(self, items: list[tuple[object, str]], threshold: float):
        self.threshold = threshold
        self.ids, self.words, self.answers = [], [], []
        for item_id, text in items:
            body, _, answer = text.strip().rpartition("\n")
            if not body:
                body, stop, answer = text.strip().rstrip(".?! ").rpartition(". ")
            words = _words(text)
            if len(words):
                self.ids.append(item_id)
                self.words.append(words)
                self.answers.append(len(words) - len(_words(body)) if body else 0)
        self.length = max(map(len, self.words), default=1)
        self.shingles = [
            (T.shingle_hashes(w[: len(w) - a], SHINGLE), T.shingle_hashes(w[len(w) - a :], SHINGLE)) for w, a in zip(self.words, self.answers)
        ]
        self._weigh()

    def _weigh(self) -> None:
        self.terms = T.distinct(np.concatenate([np.zeros(0, dtype=np.uint64), *self.words]))
        mean = np.mean([len(w) for w in self.words] or [1])
        item, term, times = [], [], []
        for k, words in enumerate(self.words):
            found, n = np.unique(words, return_counts=True)
            item.append(np.full(len(found), k))
            term.append(np.searchsorted(self.terms, found))
            times.append(n / (n + K1 * (1 - B + B * len(words) / mean)))
        item, term, weight = (np.concatenate([np.zeros(0, kind), *c]) for c, kind in ((item, np.int64), (term, np.int64), (times, float)))
        held = np.bincount(term, minlength=len(self.terms))
        weight *= np.log1p((len(self.words) - held[term] + 0.5) / (held[term] + 0.5))
        weight /= np.bincount(item, weight, minlength=len(self.words))[item]
        bounds = np.searchsorted(item, np.arange(0, len(self.words) + BLOCK, BLOCK))
        self.block_postings = [(self.terms[term[a:b]], weight[a:b], item[a:b] % BLOCK) for a, b in zip(bounds[:-1], bounds[1:])]

        common, mass = np.zeros(len(self.terms), dtype=bool), np.zeros(len(self.words))
        by_term = np.argsort(term, kind="stable")
        starts = np.searchsorted(term[by_term], np.arange(len(self.terms) + 1))
        for t in np.argsort(-held, kind="stable"):
            rows = by_term[starts[t] : starts[t + 1]]
            if (mass[item[rows]] + weight[rows]).max() >= self.threshold / 2:
                break
            mass[item[rows]] += weight[rows]
            common[t] = True
        blocks = (len(self.words) + BLOCK - 1) // BLOCK
        self.common_most = np.array([mass[k * BLOCK : (k + 1) * BLOCK].max() for k in range(blocks)])
        rare = ~common[term]
        key = term[rare] * max(blocks, 1) + item[rare] // BLOCK
        order = np.argsort(key, kind="stable")
        key, first = np.unique(key[order], return_index=True)
        self.block_most = np.maximum.reduceat(weight[rare][order], first) if len(key) else np.zeros(0)
        self.block_of, self.block_start = key % max(blocks, 1), np.searchsorted(key // max(blocks, 1), np.arange(len(self.terms) + 1))
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[(self.terms[~common] >> np.uint64(44)).astype(np.int64)] = True

    def search(self, column: pa.Array, min_overlap: float) -> Iterator[tuple[int, int, float, float, float]]:
        """Yield (row, item, score, question overlap, answer overlap), each
        row and item once with its best passage."""
        for first, last, data, offsets in T.text_blocks(column):
            starts, ends, at = T.word_bounds(data, offsets)
            words, best = T.hash_words(data, starts, ends), {}
            for row, begin, block in self._passages(words, at):
                passage = words[begin : min(begin + 2 * self.length, at[row + 1])]
                terms, weights, owner = self.block_postings[block]
                scores = np.bincount(owner, weights * np.isin(terms, passage))
                for item in (np.flatnonzero(scores >= self.threshold) + block * BLOCK).tolist():
                    runs = T.shingle_hashes(passage, SHINGLE)
                    question, answer = (self._overlap(part, passage, runs) for part in self.shingles[item])
                    sizes = [len(part) for part in self.shingles[item]]
                    words_of_answer = self.words[item][len(self.words[item]) - self.answers[item] :]
                    answered = not len(words_of_answer) or np.isin(words_of_answer, passage).mean() >= ANSWER_WORDS
                    if answered and question * sizes[0] + answer * sizes[1] >= min_overlap * sum(sizes):
                        found = min(1.0, float(scores[item - block * BLOCK])), question, answer
                        best[row, item] = max(best.get((row, item), found), found)
            for (row, item), found in sorted(best.items()):
                yield first + row, item, *found

    def _overlap(self, part: np.ndarray, passage: np.ndarray, runs: np.ndarray) -> float:
        if len(part) == 1:  # perhaps fewer words than a shingle
            runs = np.concatenate([T.shingle_hashes(passage[k : k + n], SHINGLE) for n in range(1, SHINGLE + 1) for k in range(len(passage) - n + 1)])
        return float(np.isin(part, runs).mean()) if len(part) else 0.0

    def _passages(self, words: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Passages and item blocks whose bounds reach the threshold. Passages
        are twice the longest item and overlap by half, so one of them holds
        every item that a text contains."""
        hit = np.flatnonzero(self.maybe[(words >> np.uint64(44)).astype(np.int64)])
        term = np.minimum(np.searchsorted(self.terms, words[hit]), len(self.terms) - 1)
        exact = self.terms[term] == words[hit] if len(hit) else np.zeros(0, dtype=bool)
        hit, term = hit[exact], term[exact]
        row = np.searchsorted(at, hit, side="right") - 1
        part = (hit - at[row]) // self.length
        spans = np.diff(at) // self.length + 1
        base = np.concatenate([[0], np.cumsum(spans)])
        place = base[row] + part
        inner = part > 0
        key = np.unique(np.concatenate([place, place[inner] - 1]) * len(self.terms) + np.concatenate([term, term[inner]]))
        place, term = key // max(len(self.terms), 1), key % max(len(self.terms), 1)
        many = self.block_start[term + 1] - self.block_start[term]
        posting = np.repeat(self.block_start[term] - np.cumsum(many) + many, many) + np.arange(many.sum())
        pair = np.repeat(place, many) * max(len(self.common_most), 1) + self.block_of[posting]
        pair, inverse = np.unique(pair, return_inverse=True)
        bound = np.bincount(inverse, self.block_most[posting], minlength=len(pair))
        block = pair % max(len(self.common_most), 1)
        for p, b in zip(*(x[bound + self.common_most[block] >= self.threshold - 1e-9] for x in (pair // max(len(self.common_most), 1), block))):
            row = int(np.searchsorted(base, p, side="right")) - 1
            yield row, int(at[row] + (p - base[row]) * self.length), int(b)


def _words(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return T.hash_words(data, *T.word_bounds(data, np.array([0, len(data)]))[:2])


def build_index(items: DataFrame, id_col: str = "item_id", text_col: str = "text", *, threshold: float = 0.5, max_bytes: int = 64 << 20) -> ItemIndex:
    """Index all test items; null and blank texts are left out.

    Every task gets a copy of the index, so a set of more than ``max_bytes``
    of text is refused with a ValueError; index its parts one by one.
    """
    chosen = items.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("text is not null")
    size = chosen.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > max_bytes:
        raise ValueError(f"{size} bytes of test items; an index holds at most {max_bytes}")
    return ItemIndex(sorted(((r.id, r.text) for r in chosen.collect()), key=lambda r: (r[0] is None, r[0], r[1])), threshold)


def find_test_items(docs: DataFrame, index: ItemIndex, id_col: str = "doc_id", text_col: str = "text", *, item_type: str = "long", min_overlap: float = 0.8) -> DataFrame:
    """Test items found in documents: one row per document and item with
    ``doc_id``, ``item_id``, ``score`` (share of the item's BM25 weight in the
    best passage), ``question_overlap`` and ``answer_overlap`` (shares of
    five-word shingles found; the last line, or else sentence, is the answer).

    Every passage of every text is a query. A pair is kept if at least
    ``min_overlap`` of the item's shingles, question and answer together, stand
    in the passage, and half of the answer's words: a question alone is no
    leak. Null and empty texts find nothing.
    """
    chosen = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(index.search(batch.column("text"), min_overlap)) if index.ids else []
            rows, items, *scores = zip(*found) if found else [[]] * 5
            ids = pa.array([index.ids[i] for i in items], type=item_arrow)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), ids, *(pa.array(s, pa.float64()) for s in scores)],
                ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"],
            )

    item_arrow = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}[item_type]
    id_type = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(run, f"doc_id {id_type}, item_id {item_type}, score double, question_overlap double, answer_overlap double")


def drop_documents_with_test_items(docs: DataFrame, index: ItemIndex, text_col: str = "text", *, min_overlap: float = 0.8) -> DataFrame:
    """Rows of ``docs`` whose text contains no test item, with all columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = np.ones(batch.num_rows, dtype=bool)
            if index.ids:
                clean[[row for row, *_ in index.search(batch.column(text_col), min_overlap)]] = False
            yield batch.filter(pa.array(clean))

    return docs.mapInArrow(run, docs.schema)
