"""Numbering a large ordered list into fixed-size batches.

A rank over the whole list (``row_number()`` without ``partitionBy``) would
pull every row into one task. Instead the rows are range-partitioned and
sorted by the ordering key, each row gets its position inside its partition
from ``monotonically_increasing_id`` (partition index in the upper bits, row
position in the lower 33), the sorted data is checkpointed so the partitions
stay fixed, and the per-partition row counts - one number per partition, a
bounded list - become offsets joined back by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parlance.session import checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def global_rank(df: DataFrame, order: list[Column | str], rank_col: str = "i") -> DataFrame:
    """Add a 0-based rank of each row in ``order`` (ascending, no ties expected)."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    fixed = ordered.checkpoint(eager=True)
    part = F.shiftrightunsigned(F.col("_mid"), 33)
    counts = fixed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a running sum over this small table is cheap.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")
    )
    ranked = fixed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    pos = F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    return ranked.withColumn(rank_col, (F.col("_off") + pos).cast("bigint")).drop(
        "_part", "_off", "_mid"
    )


def fixed_size_batches(df: DataFrame, order: list[Column | str], n: int) -> DataFrame:
    """Add ``batch_id = floor(i / n)`` and ``slot = i mod n`` in ``order``."""
    ranked = global_rank(df, order)
    return ranked.withColumn("batch_id", F.floor(F.col("i") / n).cast("bigint")).withColumn(
        "slot", (F.col("i") % n).cast("int")
    ).drop("i")
