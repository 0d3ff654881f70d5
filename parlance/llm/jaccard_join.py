"""Near-duplicate documents by an exact Jaccard join over word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlance.llm import text_arrays as T
from parlance.llm.components import connected_components
from parlance.session import materialize

#: Counters of word frequencies, which order shingles from rare to frequent: 2 to this power.
ORDER_BITS = 18
#: Columns of a set's sketch of 256 bits.
SKETCH = ("sketch_a", "sketch_b", "sketch_c", "sketch_d")
#: Sets with more shingles, which fill that sketch, also have one with a bit or more for each shingle.
WIDE_FROM = 512
#: Row keys (8 bytes each) that are sent to every task; more are joined by a shuffle.
SENT_KEYS = 2_000_000


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are similar.

    Two documents link when 100 * (shared shingles) >= percent * (shingles of
    either). Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest id reachable over links) and ``row_key`` (a
    hash of id and text that names the row).

    Words are compared with A-Z lower-cased. A text with fewer words than a
    shingle has one shingle, its whole word sequence. A null, empty or blank
    text has none and links with nothing; its component is its own id. Equal
    texts always share a component, repeated rows as well. A null id counts
    as larger than any other: a group's id is null only if all its ids are.
    Other columns of ``docs`` are not read.

    Rare shingles come first in one global order, so similar sets share one
    among their first few: only those are joined. Equal sets collapse into
    one node. A first pass compares each node with the leader of each shared
    shingle, the node with the most copies, and links whole groups of copies
    at a cost in proportion to their size. A second pass compares what the
    first left in different components. Length, position and sketch bounds
    discard pairs inside the join, and every remaining pair is verified once
    on the full sets.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows = rows.withColumn("row_key", F.xxhash64("doc_id", "text"))
    counts = _word_counts(rows)
    keyed = materialize(
        rows.mapInArrow(
            _prefixes(words, percent, counts),
            f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, row_key long, node long, n long, {', '.join(f'{c} long' for c in SKETCH)}, wide array<long>, prefix array<long>",
        )
    )
    nodes = keyed.where("n > 0").groupBy("node").agg(F.count("*").cast("int").alias("copies"), F.first("n").alias("n"), F.first("prefix").alias("prefix"))
    postings = nodes.select("node", "copies", "n", F.posexplode("prefix").alias("at", "token"))
    leaders = materialize(postings.groupBy("token").agg(F.max(F.struct("copies", "n", "at", "node")).alias("lead"), F.count("*").alias("held")).where("held > 1"))
    shared = materialize(postings.join(leaders, "token").select("token", "node", "n", "at", *[F.col(f"lead.{c}").alias(f"lead_{c}") for c in ("node", "n", "at")]))
    facts = keyed.join(shared.select("node").distinct(), "node", "left_semi").groupBy("node").agg(
        F.min("row_key").alias("row_key"), *[F.first(c).alias(c) for c in (*SKETCH, "wide")]
    )
    facts = materialize(facts)

    led = shared.where("node <> lead_node").where(_may_reach(percent, "n", "lead_n", "at", "lead_at"))
    led = _close_sketches(led.select(F.col("node").alias("u"), F.col("lead_node").alias("v"), (F.col("n") + F.col("lead_n")).alias("both")).distinct(), facts, percent)
    roots = _linked(rows, led, facts, words, percent)
    rest = _close_sketches(_across_components(shared, roots, facts, percent), facts, percent)
    roots = _linked(rows, rest, facts, words, percent, roots.select(F.col("node").alias("u"), F.col("root").alias("v")))

    grouped = keyed.join(roots, "node", "left").select("doc_id", "row_key", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.coalesce("root", "node")).alias("root"))
    least = materialize(grouped.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("least")))
    return grouped.join(least, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"), "row_key"
    )


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings: int) -> DataFrame:
    """Rows of ``docs`` without near duplicates: one row of each group stays,
    the one with the smallest id. Documents without words all stay."""
    groups = near_duplicate_groups(docs, id_col, text_col, **settings)
    alone = F.when(F.col("n_shingles") > 0, F.lit(0)).otherwise(F.col("row_key"))
    kept = groups.groupBy("component_id", alone.alias("alone")).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("kept"))
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64(id_col, F.col(text_col).cast("string")).alias("row_key"))
    once = packed.join(materialize(kept.select("kept.row_key")), "row_key", "left_semi").dropDuplicates(["row_key"])
    return once.select(*[F.col("row").getField(c).alias(c) for c in docs.columns])


def _may_reach(percent: int, n: str, m: str, at: str, at_m: str):
    """Length and position bounds: can sets of sizes n and m that share the
    shingle at these places of the global order still be similar?"""
    lengths = (F.lit(100) * F.least(n, m) >= F.lit(percent) * F.greatest(n, m))
    most = F.least(at, at_m) + F.least(F.col(n) - F.col(at), F.col(m) - F.col(at_m))
    return lengths & (F.lit(100 + percent) * most >= F.lit(percent) * (F.col(n) + F.col(m)))


def _across_components(shared: DataFrame, roots: DataFrame, facts: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a prefix shingle but not yet a component. Of each
    shingle, only nodes outside the leader's component look for partners."""
    lead = roots.select(F.col("node").alias("lead_node"), F.col("root").alias("lead_root"))
    placed = shared.join(roots, "node", "left").join(lead, "lead_node", "left")
    placed = placed.join(facts, "node").select("token", "node", "n", "at", *SKETCH, F.coalesce("root", "node").alias("root"), (F.coalesce("root", "node") != F.coalesce("lead_root", "lead_node")).alias("outside"))
    placed = materialize(placed)
    a, b = placed.where("outside").alias("a"), placed.alias("b")
    near = (
        (F.col("a.token") == F.col("b.token")) & (F.col("a.root") != F.col("b.root"))
        & (~F.col("b.outside") | (F.col("a.node") < F.col("b.node"))) & _may_reach(percent, "a.n", "b.n", "a.at", "b.at")
        & _close("a.", "b.", F.col("a.n") + F.col("b.n"), percent)
    )
    return a.join(b, near).select(F.col("a.node").alias("u"), F.col("b.node").alias("v"), (F.col("a.n") + F.col("b.n")).alias("both")).distinct()


def _close(u: str, v: str, both: Column, percent: int) -> Column:
    """Do the sketches differ in no more bits than similar sets can differ in
    shingles? This bounds the whole rest of both sets."""
    bits = sum((F.bit_count(F.col(f"{u}{c}").bitwiseXOR(F.col(f"{v}{c}"))) for c in SKETCH), F.lit(0))
    return F.lit(100 + percent) * bits <= F.lit(100 - percent) * both


def _close_sketches(pairs: DataFrame, facts: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sketches allow that they are similar."""
    u, v = (facts.select(F.col("node").alias(k), *[F.col(c).alias(f"{k}_{c}") for c in (*SKETCH, "wide")]) for k in "uv")
    near = _close("u_", "v_", F.col("both"), percent) & _close_wide(F.col("u_wide"), F.col("v_wide"), F.col("both"), percent)
    return materialize(pairs.join(u, "u").join(v, "v").where(near).select("u", "v"))


def _close_wide(u: Column, v: Column, both: Column, percent: int) -> Column:
    """The same bound on wide sketches. One of twice the other's length is
    folded onto it; a missing or far shorter one decides nothing."""
    long, short = F.when(F.size(u) > F.size(v), u).otherwise(v), F.when(F.size(u) > F.size(v), v).otherwise(u)
    folded = F.transform(short, lambda bits, i: F.bit_count(bits.bitwiseXOR(F.get(long, i)).bitwiseXOR(F.coalesce(F.get(long, i + F.size(short)), F.lit(0).cast("long")))))
    differ = F.aggregate(folded, F.lit(0), lambda total, bits: total + bits)
    return (F.size(long) > 2 * F.size(short)) | (F.lit(100 + percent) * differ <= F.lit(100 - percent) * both)


def _linked(rows: DataFrame, pairs: DataFrame, facts: DataFrame, words: int, percent: int, known: DataFrame | None = None) -> DataFrame:
    """Components of the pairs that hold on their full sets, and known links."""
    wanted = pairs.select(F.col("u").alias("node")).union(pairs.select("v")).distinct()
    sets = _shingle_sets(rows, facts.join(wanted, "node", "left_semi").select("row_key"), words)
    left = sets.select(F.col("node").alias("u"), F.col("shingles").alias("left_set"))
    right = sets.select(F.col("node").alias("v"), F.col("shingles").alias("right_set"))
    both = F.size(F.array_intersect("left_set", "right_set"))
    holds = F.lit(100 + percent) * both >= F.lit(percent) * (F.size("left_set") + F.size("right_set"))
    links = pairs.join(left, "u").join(right, "v").where(holds).select("u", "v")
    return connected_components(links if known is None else links.unionByName(known))


def _word_counts(rows: DataFrame) -> np.ndarray:
    """Occurrences of all words, counted by the first bits of their hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << ORDER_BITS, dtype=np.int64)
        for batch in batches:
            for _, _, data, offsets in T.text_blocks(batch.column(0)):
                words = T.hash_words(data, *T.word_bounds(data, offsets)[:2])
                total += np.bincount((words >> np.uint64(64 - ORDER_BITS)).astype(np.int64), minlength=len(total))
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(total[slots])], ["slot", "n"])

    counted = rows.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    order = np.zeros(1 << ORDER_BITS, dtype=np.int64)
    order[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    return order


def _documents(column: pa.Array) -> Iterator[np.ndarray]:
    """Word hashes of each text."""
    for first, last, data, offsets in T.text_blocks(column):
        starts, ends, at = T.word_bounds(data, offsets)
        hashes = T.hash_words(data, starts, ends)
        yield from (hashes[low:high] for low, high in zip(at[:-1], at[1:]))


def _prefixes(words: int, percent: int, counts: np.ndarray):
    """Size, name, sketch and rarest shingles of each text's shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sizes, prefixes, wide = [], [], [], []
            for text in _documents(batch.column("text")):
                own, first = np.unique(T.shingle_hashes(text, words), return_index=True)
                common = counts[(text >> np.uint64(64 - ORDER_BITS)).astype(np.int64)]
                rarest = np.lib.stride_tricks.sliding_window_view(common, min(words, len(text))).min(axis=1)[first] if len(text) else common
                n = len(own)
                prefixes.append(own[np.argsort(rarest, kind="stable")[: n - (percent * n + 99) // 100 + 1]])
                sizes.append(n)
                names.append((_name(own), *_odd_slots(own, 256)))  # the sum names the set
                wide.append(_odd_slots(own, 1 << (n - 1).bit_length()) if n > WIDE_FROM else own[:0])
            keys = np.array(names, dtype=np.uint64).reshape(-1, 5).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"), pa.array(keys[:, 0]), pa.array(np.array(sizes, dtype=np.int64)),
                 *(pa.array(keys[:, k]) for k in range(1, 5)), T.list_column([w.view(np.int64) for w in wide], pa.int64()), T.list_column([p.view(np.int64) for p in prefixes], pa.int64())],
                ["doc_id", "row_key", "node", "n", *SKETCH, "wide", "prefix"],
            )

    return run


def _odd_slots(shingles: np.ndarray, slots: int) -> np.ndarray:
    """A bit for each slot that an odd number of shingles hit."""
    odd = np.bincount((shingles & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _name(shingles: np.ndarray) -> np.uint64:
    return T.mix(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64)


def _shingle_sets(rows: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """Full shingle sets of the wanted rows: ``node``, ``shingles``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [T.distinct(T.shingle_hashes(text, words)) for text in _documents(batch.column(0))]
            nodes = np.array([_name(s) for s in sets], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(nodes), T.list_column([s.view(np.int64) for s in sets], pa.int64())], ["node", "shingles"])

    wanted = materialize(wanted)
    if wanted.count() <= SENT_KEYS:
        wanted = F.broadcast(wanted)  # spares a shuffle of all texts
    chosen = rows.join(wanted, "row_key", "left_semi").dropDuplicates(["row_key"]).select("text")
    return materialize(chosen.mapInArrow(run, "node long, shingles array<long>"))
