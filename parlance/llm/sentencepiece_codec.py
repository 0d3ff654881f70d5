"""SentencePiece BPE encoding that keeps every piece's place in the text.

A text is normalised by the model's compiled character map, longest prefix
first, while an alignment records which original byte each normalised byte
came from. The result splits into segments (leading blanks plus the run up to
the next blank) that no piece of the vocabulary can cross, so the merges of a
segment depend on nothing around it and are kept for the next time it occurs.
"""

from __future__ import annotations

import hashlib
import heapq
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlance.llm import text_arrays as T

BLANK = "▁"
#: Segments a worker remembers before it starts afresh, and the longest one worth it.
REMEMBERED, REMEMBERED_LENGTH = 300_000, 48


@dataclass
class SentencePieceModel:
    """Vocabulary and normaliser of a BPE model with byte fallback."""

    pieces: list[str]
    scores: dict[str, float]
    byte_ids: list[int]
    silent_ids: set[int]
    end_id: int
    char_map: bytes
    dummy_prefix: bool
    squeeze_blanks: bool
    known: dict = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, path: str) -> SentencePieceModel:
        """Read a ``.model`` file. Other model types, user-defined pieces and
        models without byte fallback are refused with a ValueError."""
        from sentencepiece import sentencepiece_model_pb2 as proto

        model = proto.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        kind = model.SentencePiece
        if (
            model.trainer_spec.model_type != proto.TrainerSpec.BPE or not model.trainer_spec.byte_fallback
            or model.trainer_spec.treat_whitespace_as_suffix or not model.normalizer_spec.escape_whitespaces
            or any(p.type in (kind.USER_DEFINED, kind.UNUSED) for p in model.pieces)
        ):
            raise ValueError(f"{path}: only plain BPE models with byte fallback are supported")
        names = [p.piece for p in model.pieces]
        return cls(
            pieces=names,
            scores={p.piece: p.score for p in model.pieces if p.type == kind.NORMAL},
            byte_ids=[names.index(f"<0x{b:02X}>") for b in range(256)],
            silent_ids={i for i, p in enumerate(model.pieces) if p.type == kind.CONTROL},
            end_id=names.index(model.trainer_spec.eos_piece),
            char_map=model.normalizer_spec.precompiled_charsmap,
            dummy_prefix=model.normalizer_spec.add_dummy_prefix,
            squeeze_blanks=model.normalizer_spec.remove_extra_whitespaces,
        )

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("known", "_lookup")} | {"known": {}}

    def _prepare(self) -> dict:
        ids = {piece: i for i, piece in enumerate(self.pieces) if piece in self.scores}
        inner = any(BLANK in piece.lstrip(BLANK) for piece in ids)
        lines = any("\n" in piece for piece in ids)
        pattern = r"(?s).+" if inner else rf"{BLANK}*[^{BLANK}]+|{BLANK}+" if lines else rf"{BLANK}*[^{BLANK}\n]+|{BLANK}+|\n"
        units = np.frombuffer(self.char_map, "<u4", struct.unpack("<I", self.char_map[:4])[0] // 4, 4) if self.char_map else np.zeros(0, "<u4")
        self.known = Remembered(self)
        self._lookup = {
            "ids": ids, "split": re.compile(pattern).findall, "bytes": {i: b for b, i in enumerate(self.byte_ids)},
            "surface": [piece.replace(BLANK, " ") for piece in self.pieces],
            "width": np.array([1 if i in set(self.byte_ids) else len(piece.encode()) for i, piece in enumerate(self.pieces)]),
            "names": [str(i) for i in range(len(self.pieces))], "merges": MergeTable(self.pieces, self.scores),
            "units": units.tolist(), "normal": self.char_map[4 + 4 * len(units):],
        }
        return self._lookup

    @property
    def lookup(self) -> dict:
        return self.__dict__.get("_lookup") or self._prepare()

    def segments(self, texts: list[str]) -> list[list[tuple[str, str]]]:
        """Encoded segments of every text, each as its ids in decimal and the
        text they decode to. New short segments are merged all at once."""
        split, known = self.lookup["split"], self.known
        parts = [split(self._escape(t) if self.keeps_characters else self.normalise(t)[0]) for t in texts]
        if len(known) >= REMEMBERED:
            known.clear()
        new = [s for s in set().union(*parts).difference(known) if len(s) <= REMEMBERED_LENGTH]
        names, surface = self.lookup["names"].__getitem__, self.lookup["surface"].__getitem__
        for segment, ids in zip(new, self.lookup["merges"].merge_all(new)):
            if -1 in ids:
                known[segment] = self.encode_segment(segment)
            else:
                known[segment] = " ".join(map(names, ids)), "".join(map(surface, ids))
        return [list(map(known.__getitem__, p)) for p in parts]

    @property
    def keeps_characters(self) -> bool:
        """The normaliser changes nothing but blanks, one for one."""
        return not self.char_map and not self.squeeze_blanks

    def _escape(self, text: str) -> str:
        return (BLANK if self.dummy_prefix and text else "") + text.replace(" ", BLANK)

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """Normalised text and the original byte of each of its bytes."""
        source, out, origin, at = text.encode(), bytearray(), [], 0
        blank = BLANK.encode()
        after_blank = self.squeeze_blanks
        if self.dummy_prefix and source.strip(b" " if self.squeeze_blanks else b""):
            while self.squeeze_blanks and at < len(source):
                step, piece = self._longest_prefix(source, at)
                if piece.strip(b" "):
                    break
                at += step
            out += blank
            origin += [at] * len(blank)
        while at < len(source):
            step, piece = self._longest_prefix(source, at)
            while after_blank and piece.startswith(b" "):
                piece = piece[1:]
            if piece:
                escaped = piece.replace(b" ", blank)
                out += escaped
                origin += [at] * len(escaped)
                after_blank = self.squeeze_blanks and piece.endswith(b" ")
            at += step
        end = len(source)
        while self.squeeze_blanks and out.endswith(blank):
            end = origin[-1]
            del out[-len(blank):], origin[-len(blank):]
        return out.decode(), np.array([*origin, end])

    def _longest_prefix(self, source: bytes, at: int) -> tuple[int, bytes]:
        """Bytes taken at this place and what the character map makes of them:
        the longest entry of its double-array trie, else one character."""
        units, node, found = self.lookup["units"], 0, None
        if units:
            node ^= _jump(units[0])
            for k in range(at, len(source)):
                node ^= source[k]
                unit = units[node]
                if unit & 0x800000FF != source[k]:
                    break
                node ^= _jump(unit)
                if unit >> 8 & 1:
                    found = k + 1 - at, units[node] & 0x7FFFFFFF
        if found:
            normal = self.lookup["normal"]
            return found[0], normal[found[1] : normal.index(b"\0", found[1])]
        first = source[at]
        width = 1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
        return width, source[at : at + width]

    def merge(self, segment: str) -> list[str]:
        """Join neighbouring symbols, best score first, leftmost among equals."""
        scores, parts = self.scores, list(segment)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue = []
        for k in range(len(parts) - 1):
            joined = parts[k] + parts[k + 1]
            if joined in scores:
                queue.append((-scores[joined], k, joined))
        heapq.heapify(queue)
        while queue:
            _, k, joined = heapq.heappop(queue)
            right = after[k]
            if not parts[k] or right >= len(parts) or len(parts[k]) + len(parts[right]) != len(joined) or parts[k] + parts[right] != joined:
                continue
            parts[k], parts[right] = joined, ""
            after[k] = after[right]
            if after[k] < len(parts):
                before[after[k]] = k
                longer = joined + parts[after[k]]
                if longer in scores:
                    heapq.heappush(queue, (-scores[longer], k, longer))
            if before[k] >= 0:
                longer = parts[before[k]] + joined
                if longer in scores:
                    heapq.heappush(queue, (-scores[longer], before[k], longer))
        return [p for p in parts if p]

    def encode_segment(self, segment: str) -> tuple[str, str]:
        vocabulary, ids = self.lookup["ids"], []
        for piece in self.merge(segment):
            known = vocabulary.get(piece)
            ids += [known] if known is not None else [self.byte_ids[b] for b in piece.encode()]
        return " ".join(map(str, ids)), self._surface(ids)

    def _surface(self, ids: list[int]) -> str:
        out, raw, of_byte = [], bytearray(), self.lookup["bytes"]
        for i in [*ids, -1]:
            if i in of_byte:
                raw.append(of_byte[i])
                continue
            if raw:
                out.append(_decode_bytes(bytes(raw)))
                raw.clear()
            if i >= 0 and i not in self.silent_ids:
                out.append(self.pieces[i].replace(BLANK, " "))
        return "".join(out)

    def decode(self, ids: list[int]) -> str:
        """Text of a sequence of ids; control ids are silent."""
        return self.finish(self._surface(ids))

    def finish(self, surface: str) -> str:
        """Drop the blank that the normaliser put before the first word."""
        return surface[1:] if surface.startswith(" ") and (self.dummy_prefix or self.squeeze_blanks) else surface

    def encode(self, text: str) -> tuple[list[int], list[int], list[int]]:
        """Ids of a text with the end id, and the start and end byte of each
        piece in the original text (the end id has an empty span there)."""
        ids, starts, ends = self.encode_all([text])[0]
        return ids.tolist(), starts.tolist(), ends.tolist()

    def encode_all(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """``encode`` of many texts, as arrays."""
        return [self._project(text, found) for text, found in zip(texts, self.segments(texts))]

    def _project(self, text: str, found: list[tuple[str, str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        source = np.frombuffer(text.encode(), dtype=np.uint8)
        size = np.array([len(source)])
        if not found:
            return np.array([self.end_id]), size, size
        ids = np.fromstring(" ".join([s[0] for s in found]), dtype=np.int64, sep=" ")
        ends = np.cumsum(self.lookup["width"][ids])
        if not self.keeps_characters:
            origin = self.normalise(text)[1]
        else:
            blank = len(BLANK.encode())
            origin = np.repeat(np.arange(len(source) + 1), np.append(np.where(source == 32, blank, 1), 1))
            origin = np.append(np.zeros(blank * self.dummy_prefix, dtype=np.int64), origin)
        starts = origin[np.append(0, ends[:-1])]
        return np.append(ids, self.end_id), np.append(starts, size), np.append(origin[ends], size)


def _jump(unit: int) -> int:
    return unit >> 10 << ((unit & 512) >> 6)


def _decode_bytes(raw: bytes) -> str:
    """UTF-8 text; each byte that is no part of a character becomes U+FFFD."""
    out = []
    while raw:
        try:
            out.append(raw.decode())
            break
        except UnicodeDecodeError as error:
            out.append(raw[: error.start].decode() + "�")
            raw = raw[error.start + 1 :]
    return "".join(out)


class MergeTable:
    """Merges of many short segments at once, one per segment and step."""

    def __init__(self, pieces: list[str], scores: dict[str, float]):
        ids = {piece: i for i, piece in enumerate(pieces) if piece in scores}
        order = {piece: k for k, piece in enumerate(sorted(ids, key=lambda p: (-scores[p], ids[p])))}
        joins = sorted(
            (ids[piece[:k]] * len(pieces) + ids[piece[k:]], order[piece], i)
            for piece, i in ids.items() for k in range(1, len(piece)) if piece[:k] in ids and piece[k:] in ids
        )
        self.count = len(pieces)
        self.keys, self.ranks, self.joined = (np.array(c, dtype=np.int64) for c in zip(*joins))
        self.symbols = np.full(0x110000, -1, dtype=np.int64)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair's merge in the table, -1 if there is none."""
        keys = left * self.count + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), at, -1)

    def merge_all(self, segments: list[str]) -> list[list[int]]:
        """Symbols of every segment after all merges; -1 is an unknown one."""
        if not segments:
            return []
        never = np.int64(1) << 62
        symbol = self.symbols[np.frombuffer("".join(segments).encode("utf-32-le", "surrogatepass"), dtype="<u4")]
        owner = np.repeat(np.arange(len(segments)), [len(s) for s in segments])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        place = self.find(symbol, np.append(symbol[1:], -1))
        place[np.append(owner[1:] != owner[:-1], True)] = -1
        while len(symbol):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            cost = np.where(place >= 0, (self.ranks[place] << 32) + np.arange(len(place)), never)
            best = np.minimum.reduceat(cost, first)
            over = best == never
            ended = np.repeat(over, np.diff(np.append(first, len(symbol))))
            done.append((owner[ended], symbol[ended]))
            at = best[~over] & 0xFFFFFFFF
            symbol[at] = self.joined[place[at]]
            keep = ~ended
            keep[at + 1] = False
            place[at] = place[at + 1]
            moved = np.cumsum(keep)[at] - 1
            symbol, owner, place = symbol[keep], owner[keep], place[keep]
            for k in (moved, moved[moved > 0] - 1):
                k = k[k + 1 < len(symbol)]
                place[k] = np.where(owner[k] == owner[k + 1], self.find(symbol[k], symbol[k + 1]), -1)
        owner, symbol = (np.concatenate(c) for c in zip(*done))
        order = np.argsort(owner, kind="stable")
        bounds = np.searchsorted(owner[order], np.arange(len(segments) + 1)).tolist()
        values = symbol[order].tolist()
        return [values[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


class Remembered(dict):
    """Encoded segments of this worker, bounded in number and length."""

    def __init__(self, model: SentencePieceModel):
        super().__init__()
        self.model = model

    def __missing__(self, segment: str) -> tuple[str, str]:
        found = self.model.encode_segment(segment)
        if len(segment) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[segment] = found
        return found


def encode_texts(docs: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` with ``token_ids``, ``token_starts`` and ``token_ends``.

    Ids end with the end id; starts and ends are byte offsets in the original
    text. A null text counts as empty and has only the end id. Columns of the
    same names in ``docs`` are replaced.
    """
    model = SentencePieceModel.load(model_path)
    docs = docs.drop("token_ids", "token_starts", "token_ends")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 256) for k in range(0, batch.num_rows, 256)):
                found = model.encode_all([t or "" for t in part.column(text_col).to_pylist()])
                lists = [T.list_column([f[k] for f in found], pa.int32()) for k in range(3)]
                yield T.with_columns(part, token_ids=lists[0], token_starts=lists[1], token_ends=lists[2])

    return docs.mapInArrow(run, T.schema_with(docs, token_ids="array<int>", token_starts="array<int>", token_ends="array<int>"))


def round_trip_digests(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text with the places of its pieces, decode its ids again,
    and return digests of all three.

    One row per input row: ``doc_id``, ``n_tokens`` (with the end id),
    ``ids_sha256`` (ids in decimal, joined by blanks), ``decoded_sha256``,
    ``same_text`` (the decoded text equals the original; a null counts as
    empty) and ``spans_sha256`` (start and end byte of each token in turn, as
    little-endian 32-bit numbers). No token list leaves the task.
    """
    model = SentencePieceModel.load(model_path)
    chosen = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    end = str(model.end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for part in (batch.column("text").slice(k, 256) for k in range(0, batch.num_rows, 256)):
                texts = [t or "" for t in part.to_pylist()]
                for text, found in zip(texts, model.segments(texts)):
                    ids = " ".join([*[s[0] for s in found], end])
                    decoded = model.finish("".join([s[1] for s in found]))
                    _, starts, ends = model._project(text, found)
                    digests = [hashlib.sha256(b).hexdigest() for b in (ids.encode(), decoded.encode(), np.stack([starts, ends], axis=1).astype("<i4").tobytes())]
                    rows.append((len(starts), *digests[:2], decoded == text, digests[2]))
            columns = [pa.array(c) for c in zip(*rows)] or [pa.array([], t) for t in (pa.int64(), pa.string(), pa.string(), pa.bool_(), pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "same_text", "spans_sha256"])

    id_type = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(run, f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string, same_text boolean, spans_sha256 string")
