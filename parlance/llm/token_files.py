"""Token ids of documents as ORC files, in the order of the document ids."""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parlance.llm import text_arrays as T

#: White space by the Unicode property, at which a byte-level tokenizer splits texts.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word or symbols with the one blank before them, or a longer gap. Letters
#: stay with symbols before them, which may belong together (as in "it's").
SEGMENT = re.compile(rf" ?[^\W_]+| ?(?:[^\w{WHITE}]|_)+[^\W_]*|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]")
#: Segments remembered by each worker, and the longest of them in characters.
REMEMBERED, REMEMBERED_LENGTH = 400_000, 40
#: Texts encoded at a time.
TEXTS = 256

#: ORC settings: an index entry with its own Bloom filter for each 1,000 documents.
ORC_OPTIONS = {
    "compression": "zstd", "orc.stripe.size": str(64 << 20), "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01",
}


class Alphabet(dict):
    """Characters as the tokenizer's model reads them."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = found = self.split(chr(code))[0][0]
        return found


class SegmentEncoder(dict):
    """Token ids of text segments, as little-endian 32-bit bytes.

    The tokenizer never joins characters across segments, so each distinct
    one is encoded once and remembered. The memory is bounded.
    """

    def __init__(self, settings: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(settings)
        self.model, self.alphabet = self.tokenizer.model, Alphabet(self.tokenizer)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, segment: str) -> bytes:
        if segment.lstrip(" ").isalpha():  # one word for the tokenizer
            tokens = self.model.tokenize(segment.translate(self.alphabet))
            ids = struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])
        else:
            ids = self.library(segment)
        if len(segment) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[segment] = ids
        return ids

    def library(self, text: str) -> bytes:
        """Ids of a text through all steps of the tokenizer."""
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text. One that spells a special token is not split,
        as that token's neighbours are then read on their own."""
        if any(token in text for token in self.special):
            return self.library(text)
        return b"".join([self[segment] for segment in SEGMENT.findall(text)])


@lru_cache(maxsize=1)
def _encoder(settings: str) -> SegmentEncoder:
    """One encoder for all tasks of a worker."""
    return SegmentEncoder(settings)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", *, end_id: int = 0) -> None:
    """Write the token ids of every row of ``docs`` to ORC files under ``path``.

    ``tokenizer`` is the JSON file of a byte-level tokenizer. Each text gets
    the ids that it gives without adding special tokens, then ``end_id``. A
    null or empty text has the end id alone. Rows are in ascending order of
    their id over all files, null ids first, and rows of one id by a hash of
    their text. Other columns are not read.

    Columns: ``doc_id``, ``part`` (number of the file), ``place`` (ids before
    the document in its file), ``n_tokens`` and ``tokens``. Integers are stored
    by run length; every 1,000 rows have their own index entry and Bloom
    filter on ``doc_id``, so a search reads few of them. Each task writes its
    own range of ids, and a lost one writes it again.
    """
    settings = Tokenizer.from_file(tokenizer).to_str()
    end = np.array([end_id], dtype="<u4").tobytes()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = _encoder(settings), TaskContext.get().partitionId(), 0
        for batch in batches:
            for piece in (batch.slice(k, TEXTS) for k in range(0, batch.num_rows, TEXTS)):
                found = [encoder.encode(text or "") + end for text in piece.column("text").to_pylist()]
                sizes = np.array([len(f) // 4 for f in found], dtype=np.int64)
                places = before + np.cumsum(sizes) - sizes
                before = int(places[-1] + sizes[-1])
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), dtype="<i4")))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(np.full(len(sizes), part, dtype=np.int32)), pa.array(places), pa.array(sizes.astype(np.int32)), tokens],
                    ["doc_id", "part", "place", "n_tokens", "tokens"],
                )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    encoded = ordered.mapInArrow(run, f"doc_id {id_type}, part int, place long, n_tokens int, tokens array<int>")
    encoded.write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows of ``doc_id``, ``start`` (ids of all documents before this one),
    ``n_tokens`` and ``tokens``. Tasks read single stripes; a filter on
    ``doc_id`` skips stripes and index entries that cannot hold it.

    The place of each file among all ids comes from its narrow columns alone,
    one row a file, which is sent to every task.
    """
    files = spark.read.orc(path)
    ends = files.groupBy("part").agg(F.max(F.col("place") + F.col("n_tokens")).alias("ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = ends.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("first"))
    return files.join(F.broadcast(firsts), "part").select("doc_id", (F.col("first") + F.col("place")).alias("start"), F.col("n_tokens").cast("long").alias("n_tokens"), "tokens")


def token_checksums(rows: DataFrame, tokens: str = "tokens") -> DataFrame:
    """``rows`` with ``ids_crc32``, the unsigned CRC-32 of the ids as
    little-endian 32-bit numbers, in place of their tokens."""
    kept = [c for c in rows.columns if c != tokens]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(tokens)
            at, ids = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<i4", copy=False)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(at[:-1], at[1:])]
            yield T.with_columns(batch.select(kept), ids_crc32=pa.array(sums, type=pa.int64()))

    return rows.mapInArrow(run, T.schema_with(rows.select([f"`{c}`" for c in kept]), ids_crc32="long"))
