"""Find stretches of words that repeat themselves, and drop the repeats."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlance.llm import text_arrays as T

#: Two primes under 2^31 and the bases of the hashes that compare long stretches of words.
HASHES = ((2_147_483_647, 1_000_003), (2_147_483_629, 999_983))
#: Words that have to agree on one side at least before two places are compared further.
SEED = 3


class Rules(NamedTuple):
    """Every use of every rule of a grammar: number of the rule, first word of
    the use, words of the rule's left part and of both parts."""

    rule: np.ndarray
    at: np.ndarray
    left: np.ndarray
    size: np.ndarray


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, min_words: int = 12) -> DataFrame:
    """Runs of periodic words in every text, and the text without repeats.

    A run is a stretch of consecutive words in which words ``period`` apart
    are equal, for the smallest such period, that no neighbouring word
    extends, and that holds two periods and ``min_words`` words at least.
    Returns one row per input row:

    * ``doc_id``
    * ``runs``: array of (start, length, period) by start, then period, in
      words from 0
    * ``collapsed``: the words joined by single blanks, without those that
      stand in a run behind its first period

    Words are separated by ASCII white space and compared exactly (by 64-bit
    hashes). A null, empty or blank text has no runs and collapses to an empty
    one. Equal ids and repeated rows stay apart. Other columns are not read.

    Each block of texts is compressed by Re-Pair: the pairs that occur most
    become rules, round after round. Runs that cross the middle of a rule are
    looked for once, in its first use, and carried to all other uses. Work and
    memory follow a block of a few megabytes or one longer text.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in T.text_blocks(batch.column("text")):
                runs, bounds, texts, ends = _block_runs(data, offsets, min_words)
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.StructArray.from_arrays([pa.array(c) for c in runs.T.copy()], fields=list(kind)))
                collapsed = pa.LargeStringArray.from_buffers(last - first, pa.py_buffer(ends), pa.py_buffer(texts)).cast(pa.string())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, last - first), lists, collapsed], ["doc_id", "runs", "collapsed"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def _block_runs(data: np.ndarray, offsets: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of all texts of a block as rows of start, length and period, the
    first run of each text, and the collapsed texts with their offsets."""
    starts, ends, first = T.word_bounds(data, offsets)
    words = np.unique(T.hash_words(data, starts, ends, letters=T.EXACT), return_inverse=True)[1].astype(np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    runs = _text_runs(words, text, first, min_words)
    begin, length, period = runs.T

    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, begin + period, 1)
    np.add.at(edges, begin + length, -1)
    kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[starts[kept]] += 1
    inside[ends[kept]] -= 1
    chosen = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    gaps = ends[kept[:-1][text[kept[1:]] == text[kept[:-1]]]]  # a gap follows every word but a text's last
    chosen[gaps] = True
    data = data.copy()
    data[gaps] = 32
    sizes = np.concatenate([[0], np.cumsum(chosen)])[offsets]
    owner = text[begin]
    return np.stack([begin - first[owner], length, period], axis=1), np.searchsorted(owner, np.arange(len(first))), data[chosen], sizes


def _text_runs(words: np.ndarray, text: np.ndarray, first: np.ndarray, min_words: int) -> np.ndarray:
    """Runs as rows of start, length and period, sorted, in words of the block."""
    rules = _compress(words, text, first, min_words)
    _, lead, number = np.unique(rules.rule, return_index=True, return_inverse=True)
    low, middle, high = rules.at[lead], rules.at[lead] + rules.left[lead], rules.at[lead] + rules.size[lead]
    owner, begin, end, period = _crossing(words, text, low, middle, high, min_words)
    order = np.lexsort((period, end, begin, owner))
    owner, begin, end, period = (c[order] for c in (owner, begin, end, period))
    least = np.ones(len(owner), dtype=bool)  # the same stretch also has multiples of its period
    least[1:] = (owner[1:] != owner[:-1]) | (begin[1:] != begin[:-1]) | (end[1:] != end[:-1])
    owner, begin, end, period = (c[least] for c in (owner, begin, end, period))

    uses = np.argsort(number, kind="stable")
    bounds = np.searchsorted(number[uses], np.arange(len(lead) + 1))
    found, use = _ranges(bounds[owner], bounds[owner + 1])
    shift = rules.at[uses[use]] - low[owner[found]]
    begin, end, period = begin[found] + shift, end[found] + shift, period[found]
    of = text[begin] if len(begin) else begin
    before, after = np.maximum(begin - 1, 0), np.minimum(end, len(words) - 1)
    whole = (begin == first[of]) | (words[before] != words[np.minimum(before + period, len(words) - 1)])
    whole &= (end == first[of + 1]) | (words[after] != words[np.maximum(after - period, 0)])
    runs = np.unique(np.stack([begin, period, end - begin], axis=1)[whole], axis=0)
    return runs[:, [0, 2, 1]]


def _compress(words: np.ndarray, text: np.ndarray, first: np.ndarray, min_words: int) -> Rules:
    """Re-Pair over all texts at once, then pairs of neighbours until each text
    is one symbol. Returns the uses of rules of ``min_words`` words and more.

    In each round every pair that occurs twice or more becomes a rule where no
    neighbouring pair comes before it; frequent pairs come first, then those
    with a smaller hash, so that rules stay balanced.
    """
    symbols, at, owner = words.copy(), np.arange(len(words)), text.copy()
    size = np.ones(len(words), dtype=np.int64)
    unused = int(words.max(initial=0)) + 1
    live = np.ones(len(words), dtype=bool)
    rules: list[tuple[np.ndarray, ...]] = []

    def replace(pick: np.ndarray, number: np.ndarray) -> np.ndarray:
        """Put a rule in place of each picked symbol and the next one."""
        nonlocal symbols, at, owner, size
        both = size[pick] + size[pick + 1]
        long = both >= min_words
        rules.append((number[long], at[pick][long], size[pick][long], both[long]))
        symbols[pick], size[pick] = number, both
        keep = np.ones(len(symbols), dtype=bool)
        keep[pick + 1] = False
        symbols, at, owner, size = symbols[keep], at[keep], owner[keep], size[keep]
        return keep

    while True:
        places = np.flatnonzero(live[:-1] & (owner[1:] == owner[:-1]))
        if len(twins := np.flatnonzero((symbols[1:] == symbols[:-1]) & (owner[1:] == owner[:-1]))):
            # of equal symbols in a row, pair the first with the second, the third with the fourth
            start = np.maximum.accumulate(np.where(np.diff(twins, prepend=-2) > 1, twins, 0))
            odd = np.zeros(len(symbols), dtype=bool)
            odd[twins[(twins - start) % 2 == 1]] = True
            places = places[~odd[places]]
        pairs, pair, count = np.unique(symbols[places] * unused + symbols[places + 1], return_inverse=True, return_counts=True)
        if not np.any(count > 1):
            break
        rank = np.empty(len(pairs), dtype=np.int64)
        rank[np.lexsort((T.mix(pairs.astype(np.uint64)), count))] = np.arange(1, len(pairs) + 1)
        rank[count < 2] = 0
        claim = np.zeros(len(symbols) + 1, dtype=np.int64)
        claim[places] = rank[pair]
        best = (rank[pair] > claim[places - 1]) & (rank[pair] > claim[places + 1])
        best &= np.bincount(pair[best], minlength=len(pairs))[pair] > 1
        names, number = np.unique(pair[best], return_inverse=True)
        pick = places[best]
        changed = claim[:-1] > 0
        changed[pick] = True
        changed[np.maximum(pick - 1, 0)] = True
        live = changed[replace(pick, number + unused)]
        unused += len(names)

    while True:
        place = np.arange(len(symbols)) - np.searchsorted(owner, owner)
        pick = np.flatnonzero((place[:-1] % 2 == 0) & (owner[1:] == owner[:-1]))
        if not len(pick):
            break
        replace(pick, unused + np.arange(len(pick)))
        unused += len(pick)
    return Rules(*(np.concatenate(c) if rules else np.zeros(0, dtype=np.int64) for c in zip(*rules or [((),) * 4])))


def _crossing(words: np.ndarray, text: np.ndarray, low: np.ndarray, middle: np.ndarray, high: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """Periodic stretches in ``low`` to ``high`` around each ``middle``, as long
    as these bounds let them be: number, begin, end and period of each.

    A stretch with two periods and ``min_words`` words makes the words around
    the middle return one period away, six of them at least, so three on one
    side. Only places where three such words return are compared.
    """
    size = len(words)
    padded = np.append(words, -1 - np.arange(SEED)).astype(np.uint64)
    grams = np.zeros(size, dtype=np.uint64)
    for k in range(SEED):
        grams = T.mix(grams + padded[k : size + k])
    gram = np.unique(grams, return_inverse=True)[1].astype(np.int64)
    places = np.sort(gram * size + np.arange(size))
    pairs = []
    for back in (0, SEED):
        rule = np.flatnonzero((middle - back >= low) & (middle - back + SEED <= high))
        key = gram[middle[rule] - back] * size
        of, at = _ranges(np.searchsorted(places, key + low[rule]), np.searchsorted(places, key + high[rule]))
        pairs.append(rule[of] * (size + 1) + places[at] % size + back)
    pairs = np.unique(np.concatenate(pairs))
    rule, other = pairs // (size + 1), pairs % (size + 1)
    kept = (other != middle[rule]) & (other < high[rule])
    rule, other = rule[kept], other[kept]
    near, far = np.minimum(middle[rule], other), np.maximum(middle[rule], other)
    least = np.maximum(far - near, min_words - (far - near))

    def agree(step: int, most: np.ndarray) -> np.ndarray:
        """Equal words from both places in one direction, up to six."""
        total, going = np.zeros(len(near), dtype=np.int64), np.ones(len(near), dtype=bool)
        for k in range(2 * SEED):
            shift = k if step > 0 else -1 - k
            going &= (k < most) & (words[np.clip(near + shift, 0, size - 1)] == words[np.clip(far + shift, 0, size - 1)])
            total += going
        return total

    kept = agree(1, high[rule] - far) + agree(-1, near - low[rule]) >= np.minimum(least, 2 * SEED)
    rule, near, far, least = rule[kept], near[kept], far[kept], least[kept]
    ahead = _common(words, near, far, high[rule] - far, 1)
    behind = _common(words, near, far, near - low[rule], -1)
    kept = ahead + behind >= least
    return rule[kept], (near - behind)[kept], (far + ahead)[kept], (far - near)[kept]


def _common(words: np.ndarray, near: np.ndarray, far: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many words from both places on (or before them) are equal, by a
    binary search over hashes of whole stretches."""
    if not len(near):
        return most
    sums = [_prefix_hashes(words, prime, base) for prime, base in HASHES]
    length = np.zeros(len(near), dtype=np.int64)
    jump = 1 << int(most.max(initial=0)).bit_length()
    while jump := jump >> 1:
        tried = np.minimum(length + jump, most)
        a, b = (near, far) if step > 0 else (near - tried, far - tried)
        equal = tried > length
        for (prime, _), (total, powers) in zip(HASHES, sums):
            equal &= (total[a + tried] - total[a]) % prime * powers[b - a] % prime == (total[b + tried] - total[b]) % prime
        length = np.where(equal, tried, length)
    return length


def _prefix_hashes(words: np.ndarray, prime: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    powers = _powers(1 << len(words).bit_length(), prime, base)
    return np.concatenate([[0], np.cumsum((words + 1) * powers[: len(words)] % prime)]), powers


@lru_cache(maxsize=8)
def _powers(count: int, prime: int, base: int) -> np.ndarray:
    powers = np.ones(1, dtype=np.int64)
    while len(powers) < count:
        powers = np.concatenate([powers, powers * pow(base, len(powers), prime) % prime])
    return powers


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each low to each high, with the range that each is of."""
    sizes = np.maximum(high - low, 0)
    of = np.repeat(np.arange(len(low)), sizes)
    return of, np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[of]


def run_digests(found: DataFrame) -> DataFrame:
    """The rows of ``find_runs`` with their longest run and digests.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of
    length by period, rounded down) are those of the longest run, of several
    the one with the smallest start, then period; null without runs.
    ``runs_sha256`` covers ``start,length,period`` and a line feed for each
    run in order, ``collapsed_sha256`` the collapsed text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = batch.column("runs").offsets.to_numpy()
            start, length, period = (c.to_numpy() for c in batch.column("runs").values.flatten())
            longest = np.full(len(bounds) - 1, -1)
            listed = [b""] * len(longest)
            for k in np.flatnonzero(np.diff(bounds)):
                a, b = bounds[k], bounds[k + 1]
                longest[k] = a + np.argmax(length[a:b])
                listed[k] = "".join([f"{s},{n},{p}\n" for s, n, p in zip(start[a:b], length[a:b], period[a:b])]).encode()
            none = longest < 0
            best = [pa.array(np.append(c, 0)[longest], mask=none) for c in (start, length, period, 1000 * length // np.maximum(period, 1))]
            digests = [pa.array([hashlib.sha256(b).hexdigest() for b in part]) for part in (listed, batch.column("collapsed").cast(pa.binary()).to_pylist())]
            names = ["doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(bounds).astype(np.int64)), *best, *digests], names)

    id_type = found.schema["doc_id"].dataType.simpleString()
    return found.mapInArrow(run, f"doc_id {id_type}, n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed_sha256 string")
