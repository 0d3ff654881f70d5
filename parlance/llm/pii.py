"""Personal data in texts: exact patterns, and a small CRF beside them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlance.llm import text_arrays as T

KINDS = ("email", "ip", "card", "phone")
#: Labels of the CRF from 1 on; the last two have no pattern.
LABELS = (*KINDS, "name", "address")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A look-behind keeps the scan linear: a run of digits that fails at its start fails inside as well.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_DIGIT = re.compile(r"[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches: the name is the run before an @ with a domain."""
    done, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        start = at
        while domain and start > done and text[start - 1] in _LOCAL:
            start -= 1
        if domain and start < at:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans that the patterns find, by kind and then place, in characters."""
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    if not _DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 13:
            digits = _NOT_DIGIT.sub("", match[0])
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *match.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return found


#: Word-shape features: digits, letters, @ signs, dots, plus signs, brackets and hyphens, each cut off at its largest value.
_SHAPES = ((b"0123456789", 20), (b"", 5), (b"@", 1), (b".", 4), (b"+", 1), (b"()", 2), (b"-", 3))
_CLASS = np.full(256, 1, dtype=np.int64)
_CLASS[[b for b in range(128) if not chr(b).isalnum()]] = 7
for _k, (_members, _) in enumerate(_SHAPES):
    _CLASS[list(_members)] = _k
_STOPS = np.isin(np.arange(256), list(b".,;:!?"))
_STEPS = np.cumprod([1, *(most + 1 for _, most in _SHAPES)])

#: Words that tell what stands beside them: a person, a street, a phone number, a card.
CUES = (
    "mr mrs ms miss dr prof dear name signed patient",
    "street st road rd avenue ave lane drive square",
    "call phone tel telephone ring mobile fax text",
    "card visa mastercard amex",
)
# Places of a word: its own cue, the cue of the word before, and a capital or none.
_CUE_STATES = len(CUES) + 1
_PLACES = 2 * _CUE_STATES**2

# Invented lines with their personal data in brackets, labelled by hand.
LABELLED_LINES = """
Please call [phone 212-555-0142] before noon
Call [phone (312) 555-0187] or write to us
tel [phone 020 7946 0123] office hours 9 to 5
Her phone [phone 415.555.0133] is off
fax: [phone 617-555-0175]
mobile [phone 07700 900123] or room 12
The desk is at [phone 206-555-0119] until 6
Reach us on [phone (503) 555-0161] in May 2021
+1 numbers such as [phone 1-800-555-0199] are free
paid with card [card 4111 1111 1111 1112] on Monday
Visa [card 5500-0000-0000-0005] expires 09/27
card: [card 4000123412341234] was refused
mastercard [card 5105 1051 0510 5101] and 20 more
write to [email jane.roe@localhost] today
mail [email root@server] or ask at desk 4
send it to [email o'neil@example] by Friday
Mr. [name John Smith] said that the plan works
Mrs [name Mary Jones] left at 10
Dr. [name Lee] sees 14 people a day
Dear [name Anna Brown], thank you for the letter
name: [name Peter Novak] age 44
Yesterday Prof. [name Ruth Adler] spoke in Berlin
signed [name Tom Baker] on 3 March 2020
Then Ms [name Clara Diaz] and Mr [name Omar Haddad] met
patient [name Eva Lind] room 7
He lives at [address 12 Baker Street] in London
Send it to [address 4021 Oak Avenue] by 5 May
the shop on [address 7 Mill Lane] is closed
She moved to [address 310 North Park Road] in 1999
[address 55 King Street] is for sale
Our office: [address 1600 Hill Drive], second floor
We met in New York and Los Angeles in 2015
The United Nations and the World Bank agree
In the end. The river rose. Then it fell
On Monday, Berlin had 35 cases and Paris 12
Order 2390409500648960 was sent on 12 June
id 4111111111111112 in table 5
Part number 8839201744120398 costs 40
version 3.12.4 came out on 2024-03-01
The total is 1200 or 13.5 percent of 8900
Chapter 4. The Old Man And The Sea
Terms And Conditions Of Use For All Guests In Both Houses
Red Red Red Red Red Red Red Red Red Red Red Red
So So So So So So So So So So So So
Home News Sport Weather Shop Travel Food Music Arts Video Help About
Winter. Spring. Summer. Autumn. Sun. Moon. Stars. Rain. Snow. Wind. Ice. Fog.
One left. Two stayed. Then nobody. Rain came. Wind too
from 1914 to 1918 and 1939 to 1945
call foo(x, 12) and then bar[3]
The street was empty. Nobody came
The road to Rome is long
A card game for 4 players. It is fun
He said: The name of the Rose is old
x = 10 y = 200 z = 3000
see page 212 or 555 and note 100
@media screen and @import are rules
for i in range(100): total += i * 37
Temperatures of 12 to 15 degrees. Rain on Tuesday
ISBN 9780306406157 and 5000 copies
""".strip().split("\n")
_MARK = re.compile(r"\[(%s) ([^\]]+)\]" % "|".join(LABELS))


def labelled_table(lines: list[str] = LABELLED_LINES) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Texts with spans (kind, start, end) out of lines with marks like
    ``[name Jane Roe]``."""
    table = []
    for line in lines:
        text, spans, done = "", [], 0
        for mark in _MARK.finditer(line):
            text += line[done : mark.start()]
            spans.append((mark[1], len(text), len(text) + len(mark[2])))
            text, done = text + mark[2], mark.end()
        table.append((text + line[done:], spans))
    return table


@dataclass
class CrfModel:
    """Weights of a linear-chain CRF: per word shape and label, per place and
    label, and per pair of neighbouring labels. Label 0 is no personal data."""

    shapes: np.ndarray
    places: np.ndarray
    moves: np.ndarray


def _cue_table() -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the cue words, with marks behind them, and their cues."""
    words = [(word + mark, k) for k, group in enumerate(CUES, 1) for word in group.split() for mark in ("", ".", ":", ",")]
    ends = np.cumsum([len(w) for w, _ in words])
    hashes = T.hash_words(np.frombuffer("".join(w for w, _ in words).encode(), dtype=np.uint8), ends - [len(w) for w, _ in words], ends)
    order = np.argsort(hashes)
    return hashes[order], np.array([k for _, k in words])[order]


_CUE_HASHES, _CUE_KINDS = _cue_table()


def marked_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, shape, place and run of all words that have a digit, an @ or
    a single capital at the start, and of those beside them. Other words are label 0
    by rule and separate the runs."""
    starts, ends, at = T.word_bounds(data, offsets)
    telling = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((_CLASS[data] == 0) | (_CLASS[data] == 2), out=telling[1:])
    large = np.append((data >= ord("A")) & (data <= ord("Z")), False)
    capital = large[starts] & ~large[starts + 1]
    marked = (telling[ends] > telling[starts]) | capital
    first = np.zeros(len(starts) + 1, dtype=bool)
    first[at] = True
    joined, near = ~first[1 : len(starts)], marked.copy()
    near[1:] |= marked[:-1] & joined
    near[:-1] |= marked[1:] & joined
    chosen = np.flatnonzero(near)
    breaks = np.append(True, np.diff(chosen) > 1)[: len(chosen)] | first[chosen]
    starts, ends = starts[chosen], ends[chosen]
    sizes = ends - starts
    owner = np.repeat(np.arange(len(chosen)), sizes)
    inside = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    counts = np.bincount(owner * 8 + _CLASS[data[inside]], minlength=8 * len(chosen)).reshape(-1, 8)
    shape = sum(np.minimum(counts[:, k], most) * _STEPS[k] for k, (_, most) in enumerate(_SHAPES))
    hashes = T.hash_words(data, starts, ends)
    known = np.minimum(np.searchsorted(_CUE_HASHES, hashes), len(_CUE_HASHES) - 1)
    cue = np.where(_CUE_HASHES[known] == hashes, _CUE_KINDS[known], 0)
    before = np.where(breaks, 0, np.append(0, cue[:-1])[: len(cue)])
    place = capital[chosen] + 2 * (cue + _CUE_STATES * before)
    return starts, ends, np.asarray(shape, dtype=np.int64).reshape(len(chosen)), place, np.cumsum(breaks) - 1


def _padded(run: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Row, column and width of a table with one row for each run."""
    starts = np.flatnonzero(np.append(True, run[1:] != run[:-1]))
    column = np.arange(len(run)) - np.repeat(starts, np.diff(np.append(starts, len(run))))
    return run - run[0], column, int(column.max()) + 1


def viterbi(model: CrfModel, shape: np.ndarray, place: np.ndarray, run: np.ndarray) -> np.ndarray:
    """Best label of every word; all runs of similar length go together."""
    labels = np.zeros(len(shape), dtype=np.int64)
    sizes = np.bincount(run)[run] if len(run) else run
    for low in (1 << k for k in range(40)):
        rows = np.flatnonzero((sizes >= low) & (sizes < 2 * low))
        if not len(rows):
            if not (sizes >= 2 * low).any():
                break
            continue
        row, column, width = _padded(np.unique(run[rows], return_inverse=True)[1])
        score = np.zeros((row.max() + 1, width, len(model.moves)))
        score[:, :, 1:] = -1e9  # behind its end a run has label 0
        score[row, column] = model.shapes[shape[rows]] + model.places[place[rows]]
        best, back = score[:, 0] + model.moves[0], []
        for k in range(1, width):
            ways = best[:, :, None] + model.moves
            back.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + score[:, k]
        path = [(best + model.moves[:, 0]).argmax(axis=1)]
        for step in reversed(back):
            path.append(step[np.arange(len(step)), path[-1]])
        labels[rows] = np.stack(path[::-1], axis=1)[row, column]
    return labels


def train_crf(table: list[tuple[str, list[tuple[str, int, int]]]], rounds: int = 150) -> CrfModel:
    """Fit a CRF to texts with marked spans (kind, start, end in characters).

    Maximises the likelihood by gradient steps over forward and backward
    sums. Runs of words are cut at 12 words for training only.
    """
    shapes, places, runs, truth, base = [], [], [], [], 0
    for text, spans in table:
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        starts, ends, shape, place, run = marked_words(data, np.array([0, len(data)]))
        if len(starts):
            chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            label = np.zeros(len(starts), dtype=np.int64)
            for kind, start, end in spans:
                label[(chars[starts] < end) & (chars[ends] > start)] = LABELS.index(kind) + 1
            shapes.append(shape)
            places.append(place)
            truth.append(label)
            runs.append(base + run)
            base += run[-1] + 1
    count, states = int(_STEPS[-1]), len(LABELS) + 1
    if not shapes:
        return CrfModel(np.zeros((count, states)), np.zeros((_PLACES, states)), np.zeros((states, states)))
    shape, place, truth, run = map(np.concatenate, (shapes, places, truth, runs))
    _, column, _ = _padded(run)
    run = np.unique(run * (1 << 20) + column // 12, return_inverse=True)[1]
    row, column, width = _padded(run)
    size = row.max() + 1
    parts = np.stack([*(shape // _STEPS[k] % (most + 1) + 32 * k for k, (_, most) in enumerate(_SHAPES)), place + 32 * len(_SHAPES)], axis=1)
    weights, moves = np.zeros((32 * len(_SHAPES) + _PLACES, states)), np.zeros((states, states))
    slow_w, slow_m = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    chain = np.zeros((size, width + 2), dtype=np.int64)
    chain[row, column + 1] = truth
    seen_moves = np.zeros_like(moves)
    np.add.at(seen_moves, (chain[:, :-1], chain[:, 1:]), 1)
    for _ in range(rounds):
        score = np.full((size, width + 2, states), -50.0)
        score[:, :, 0] = 0
        score[row, column + 1] = weights[parts].sum(axis=1)
        scale = score.max(axis=2, keepdims=True)
        local, step = np.exp(score - scale), np.exp(moves)
        ahead, behind = [local[:, 0]], [np.ones((size, states))]
        for k in range(1, width + 2):
            found = (ahead[-1] @ step) * local[:, k]
            ahead.append(found / found.sum(axis=1, keepdims=True))
            found = (behind[-1] * local[:, -k]) @ step.T
            behind.append(found / found.sum(axis=1, keepdims=True))
        behind = behind[::-1]
        expected_moves = np.zeros_like(moves)
        for k in range(width + 1):
            joint = ahead[k][:, :, None] * step * (local[:, k + 1] * behind[k + 1])[:, None, :]
            expected_moves += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        share = np.stack(ahead, axis=1) * np.stack(behind, axis=1)
        share = (share / share.sum(axis=2, keepdims=True))[row, column + 1]
        share[np.arange(len(truth)), truth] -= 1
        gradient = np.zeros_like(weights)
        np.add.at(gradient, parts, share[:, None, :])
        gradient = gradient / size + 1e-4 * weights
        change = (expected_moves - seen_moves) / size + 1e-4 * moves
        slow_w += gradient**2
        slow_m += change**2
        weights -= 0.5 * gradient / np.sqrt(slow_w)
        moves -= 0.5 * change / np.sqrt(slow_m)
    every = np.arange(count)
    table = sum(weights[every // _STEPS[k] % (most + 1) + 32 * k] for k, (_, most) in enumerate(_SHAPES))
    return CrfModel(table, weights[32 * len(_SHAPES) :], moves)


def find_personal_data(docs: DataFrame, model: CrfModel, text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` with ``pii``: an array of (kind, start, end, pattern).

    Starts and ends count characters of the whole text. ``pattern`` tells the
    spans of the exact patterns, all of which are there, from those that only
    the CRF sees; these never overlap the former. Spans are ordered by kind
    (email, ip, card, phone, name, address) and start. Null and empty texts have none. A
    column named ``pii`` in ``docs`` is replaced.
    """
    docs = docs.drop("pii")
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[dict]] = []
            for first, last, data, offsets in T.text_blocks(batch.column(text_col)):
                texts = [t or "" for t in batch.column(text_col).slice(first, last - first).to_pylist()]
                own = [[(KINDS.index(k), s, e, True) for k, s, e in pattern_spans(t)] for t in texts]
                for row, kind, start, end in _crf_spans(model, data, offsets):
                    if all(end <= s or e <= start for _, s, e, exact in own[row] if exact):
                        own[row].append((kind, start, end, False))
                found += [[{"kind": LABELS[k], "start": s, "end": e, "pattern": x} for k, s, e, x in sorted(spans)] for spans in own]
            yield T.with_columns(batch, pii=pa.array(found, type=pa.list_(span)))

    return docs.mapInArrow(run, T.schema_with(docs, pii="array<struct<kind:string,start:int,`end`:int,pattern:boolean>>"))


def _crf_spans(model: CrfModel, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(row, kind, start, end) of neighbouring words with the same label,
    without the marks behind the last one."""
    starts, ends, shape, place, run = marked_words(data, offsets)
    if not len(starts):
        return
    label = viterbi(model, shape, place, run)
    chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    opens = np.append(True, (label[1:] != label[:-1]) | (run[1:] != run[:-1]))
    closes = np.append(opens[1:], True)
    first, last = np.flatnonzero(opens & (label > 0)), np.flatnonzero(closes & (label > 0))
    ends[last] -= (ends[last] - starts[last] > 1) & _STOPS[data[ends[last] - 1]]
    row = np.searchsorted(offsets, starts[first], side="right") - 1
    shift = chars[offsets[row]]
    yield from zip(row.tolist(), (label[first] - 1).tolist(), (chars[starts[first]] - shift).tolist(), (chars[ends[last]] - shift).tolist())
