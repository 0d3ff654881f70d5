"""Drop lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parlance.llm.arrays import GAPS, bind
from parlance.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines_of(text: Column) -> Column:
    """Lines of a text; a null or empty one has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What counts when lines are compared: no outer white space, A-Z as a-z."""
    trimmed = F.btrim(line, F.lit(GAPS))
    return F.when(F.char_length(trimmed) == F.octet_length(trimmed), F.lower(trimmed)).otherwise(F.translate(trimmed, UPPER, LOWER))


def shared_line_bitmaps(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, min_docs: int = 10, keep_first: bool = False, keep_repeats: bool = False, min_run: int = 1
) -> DataFrame:
    """Which lines to keep, for every document that loses one.

    A line goes if its key stands in at least ``min_docs`` documents; with
    ``keep_first`` its first occurrence by id and place stays, and with
    ``keep_repeats`` as well every other one in that document. Blank lines
    always stay. With ``min_run``, shared lines go only where they and their
    shared neighbours have that many characters together, so that short common
    lines (of program code, say) stay in place. Returns ``row_key`` (a hash of id and text), ``n_dropped``
    and ``keep``, a run-length bitmap: runs of kept lines as (first line from
    0, number of lines). Rows equal in id and text count as one document.

    Only hashes travel: two of 64 bits for a key, ranged over partitions and
    sorted by document and place, so each document's first occurrence shows
    against the row before it. A key that stands in a large share of all
    documents is spread over 64 ranges, whose counts are then added up.
    """
    key = F.transform(lines_of(F.col("text")), line_key)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    lines = rows.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), F.posexplode(key).alias("at", "key")).where("key <> ''")
    lines = materialize(lines.select("row_key", *["doc_id"] * keep_first, "at", F.char_length("key").alias("size"), F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b")))

    spread = lines.withColumn("part", F.pmod("row_key", F.lit(64))).repartitionByRange("a", "b", "part")
    within = Window.partitionBy("a", "b", "part").orderBy("row_key", "at")
    opens = spread.withColumn("opens", (~F.col("row_key").eqNullSafe(F.lag("row_key").over(within))).cast("int"))
    totals = [F.sum("opens").alias("n_docs")]
    if keep_first:
        totals.append(F.min(F.struct("doc_id", "row_key", "at")).alias("first"))
    common = materialize(opens.groupBy("a", "b").agg(*totals).where(F.col("n_docs") >= min_docs))
    dropped = lines.drop("doc_id").join(common, ["a", "b"])
    if keep_first:
        dropped = dropped.where("row_key <> first.row_key" if keep_repeats else "row_key <> first.row_key or at <> first.at")
    if min_run > 1:
        dropped = _long_runs(dropped, min_run)

    ends = F.concat(F.array(F.lit(-1)), F.col("gone"), F.array(F.lit(2**31 - 1)))
    runs = bind(ends, lambda e: F.transform(F.slice(e, F.lit(1), F.size(e) - 1), lambda at, k: F.struct((at + 1).alias("first"), (F.get(e, k + 1) - at - 1).alias("count"))))
    gone = dropped.groupBy("row_key").agg(F.sort_array(F.collect_set("at")).alias("gone"))
    return gone.select("row_key", F.size("gone").cast("long").alias("n_dropped"), F.filter(runs, lambda r: r["count"] > 0).alias("keep"))


def _long_runs(dropped: DataFrame, min_run: int) -> DataFrame:
    """Those of the dropped lines that follow each other over ``min_run``
    characters or more."""
    once = dropped.select("row_key", "at", "size").dropDuplicates(["row_key", "at"])
    run = F.col("at") - F.row_number().over(Window.partitionBy("row_key").orderBy("at"))
    together = F.sum("size").over(Window.partitionBy("row_key", "run"))
    return once.withColumn("run", run).withColumn("together", together).where(F.col("together") >= min_run)


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` with only the kept lines in their text, and the
    columns ``n_lines`` (before) and ``n_dropped``, which replace any of the
    same names. A document that loses nothing keeps its text, null included."""
    docs = docs.drop("n_lines", "n_dropped")
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text_col).alias("text"), F.xxhash64(id_col, F.col(text_col).cast("string")).alias("row_key"))
    joined = packed.join(bitmaps, "row_key", "left").withColumn("lines", lines_of(F.col("text")))
    kept = bind(F.col("lines"), lambda lines: F.array_join(F.flatten(F.transform("keep", lambda r: F.slice(lines, r["first"] + 1, r["count"]))), "\n"))
    text = F.when(F.col("keep").isNull(), F.col("text")).otherwise(kept).alias(text_col)
    return joined.select(
        *[text if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns],
        F.size("lines").cast("long").alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
    )
