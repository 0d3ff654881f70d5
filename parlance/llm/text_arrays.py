"""Texts of an Arrow column as numpy arrays: words, word hashes and shingles.

Everything works on the UTF-8 bytes of many texts at once. A word is a run of
bytes other than space, tab, line feed, vertical tab, form feed and carriage
return; A-Z count as a-z. Work goes on in blocks of a few megabytes, so memory
follows the block and the longest single text, not the Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 2 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
EXACT = np.arange(256, dtype=np.uint8)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def text_blocks(column: pa.Array, size: int = BLOCK_BYTES, rows: int = 1 << 30) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, row after the last, bytes, offsets) for runs of rows.

    A run holds up to ``size`` bytes and ``rows`` rows, or one longer text. Null texts are
    empty. Offsets start at 0 and have one entry more than the run has rows.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        last = min(last, len(column), first + rows)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (one-to-one)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(count, _BASE, dtype=np.uint64)
    down = np.full(count, _INVERSE, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the first word of every text
    (with one more entry for the end). Words never span two texts."""
    gap = SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    opens, closes = edge[:-1].copy(), edge[1:].copy()
    opens[1:] |= gap[:-1]
    closes[:-1] |= gap[1:]
    starts = np.flatnonzero(opens & ~gap)
    ends = np.flatnonzero(closes & ~gap) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, piece: int = 1 << 18, letters: np.ndarray = LOWER) -> np.ndarray:
    """64-bit hash of every word: a polynomial in its bytes, which are looked
    up in ``letters`` (``LOWER``: A-Z count as a-z; ``EXACT``: as they are).

    Prefix sums give all words of a piece at once; dividing by the power at
    the word's start makes the hash independent of its place.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + piece, side="right")))
        low, high = starts[i], ends[j - 1]
        size = max(piece, int(high - low))
        up, down = _powers(size) if size == piece else _powers.__wrapped__(size)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum((letters[data[low:high]].astype(np.uint64) + np.uint64(1)) * up[: high - low], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - low] - sums[starts[i:j] - low]) * down[starts[i:j] - low]
        i = j
    return mix(out)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words of one text, repeats included;
    with fewer words, one hash of the whole sequence; without words, none."""
    if not len(words):
        return words
    width = min(size, len(words))
    out = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for k in range(width):
        out = mix(out + words[k : len(words) - width + 1 + k])
    return mix(out + np.uint64(width))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


def list_column(arrays: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """One Arrow list per numpy array."""
    offsets = np.zeros(len(arrays) + 1, dtype=np.int32)
    np.cumsum([len(a) for a in arrays], out=offsets[1:])
    values = np.concatenate(arrays) if arrays else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(kind.to_pandas_dtype()), type=kind))


#: Letters a-z are 1 to 26, bytes of other scripts share 27 to 31, all else is 0.
LETTER = np.zeros(256, dtype=np.uint32)
LETTER[97:123] = LETTER[65:91] = np.arange(1, 27)
LETTER[128:] = 27 + np.arange(128) % 5


def letter_grams(data: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Number of the letter n-gram that ends at each byte, 5 bits a letter and
    the newest lowest. Blanks stand before the first byte of every text."""
    letters = LETTER[data]
    grams = letters.copy()
    for k in range(1, min(size, len(data))):
        grams[k:] |= letters[:-k] << np.uint32(5 * k)
    for k in range(size - 1):
        early = offsets[:-1][np.diff(offsets) > k] + k
        grams[early] &= np.uint32((1 << 5 * (k + 1)) - 1)
    return grams


def with_columns(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """The batch with these columns behind its own."""
    return pa.RecordBatch.from_arrays([*batch.columns, *columns.values()], [*batch.schema.names, *columns])


def schema_with(docs: DataFrame, **columns: str) -> StructType:
    """The schema of ``docs`` with columns of these types behind its own."""
    added = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in columns.items()))
    return StructType([*docs.schema.fields, *added.fields])
