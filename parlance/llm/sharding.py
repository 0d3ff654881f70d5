"""Assign rows to shards by a weighted hash tree of regions, racks and shards."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree and the share of rows it should get."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(shards: int, racks_per_region: int = 2, shards_per_rack: int = 2) -> list[Shard]:
    """Shards 0 to ``shards`` - 1 of weight 1, filled up rack by rack."""
    rack = [n // shards_per_rack for n in range(shards)]
    return [Shard(n, f"region{r // racks_per_region}", f"rack{r}") for n, r in enumerate(rack)]


def grown_tree(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a region of its own.

    No other subtree's weight changes, so rows move only into the new shard.
    A shard added to an existing rack would also draw rows into that rack and
    region, which then settle anywhere below them.
    """
    number = max((s.number for s in tree), default=-1) + 1
    return [*tree, Shard(number, f"region-of-{number}", f"rack-of-{number}", weight)]


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """Shard number of a key; null keys share one place.

    At each level every child draws a number from the key's and its own
    hash, an exponential waiting time with the child's weight as rate, and
    the first one wins. A draw depends on nothing but key, child and weight:
    if one child's weight changes, rows move only into or out of that child.
    """
    if not tree or any(s.weight <= 0 for s in tree) or len({s.number for s in tree}) < len(tree):
        raise ValueError("a tree needs shards of different numbers and positive weights")

    def descend(shards: list[Shard], levels: tuple[str, ...]) -> Column:
        if not levels:
            return F.lit(shards[0].number)
        children: dict[object, list[Shard]] = {}
        for shard in shards:
            children.setdefault(getattr(shard, levels[0]), []).append(shard)
        if len(children) == 1:
            return descend(shards, levels[1:])
        draws = []
        for place, (name, below) in enumerate(children.items()):
            even = (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{levels[0]}/{name}")), 11) + F.lit(0.5)) / F.lit(2.0**53)
            draws.append(F.struct((-F.ln(even) / F.lit(math.fsum(s.weight for s in below))).alias("wait"), F.lit(place).alias("child")))
        first = F.array_min(F.array(*draws))["child"]
        return F.element_at(F.array(*[descend(below, levels[1:]) for below in children.values()]), first + 1)

    return descend(tree, ("region", "rack", "number"))


def assign_shards(docs: DataFrame, key_col: str, tree: list[Shard], *, parts: int = 4096) -> DataFrame:
    """Rows of ``docs`` with ``shard`` and ``slot``, a number from 0 without
    gaps within the shard.

    Only the key decides the shard. Slots follow ``parts`` hash ranges of the
    key and, inside one, the row's columns, so equal rows get neighbouring
    slots. Counts of the ranges, a table of fixed size, come from a scan of
    the key alone. Columns named ``shard`` or ``slot`` in ``docs`` are
    replaced. An empty table gives an empty result.
    """
    docs = docs.drop("shard", "slot")
    part = F.pmod(F.xxhash64(F.lit("slot"), F.col(key_col)), F.lit(parts))
    # The given columns travel as one, so that their names are free.
    placed = docs.select(F.struct("*").alias("row"), F.col(key_col).alias("key"), shard_of(F.col(key_col), tree).alias("shard"), part.alias("part"))
    sizes = placed.groupBy("shard", "part").agg(F.count("*").alias("size"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    # Maps have no order, nor has anything that holds one.
    ordered = [F.col("row")[c] for c, kind in docs.dtypes if c != key_col and "map<" not in kind]
    inside = Window.partitionBy("shard", "part").orderBy("key", *ordered)
    ranked = placed.withColumn("rank", F.row_number().over(inside))
    slots = ranked.join(F.broadcast(starts), ["shard", "part"]).select("row", "shard", (F.col("start") + F.col("rank") - 1).alias("slot"))
    return slots.select("row.*", "shard", "slot")
