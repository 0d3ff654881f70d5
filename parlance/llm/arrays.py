"""Column expressions over arrays that built-in functions lack."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space that separates words, as a character class and as characters.
GAP, GAPS = r"\x20\x09-\x0D", " \t\n\x0b\x0c\r"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once for each row.

    An expression that a lambda refers to is otherwise worked out again for
    every element, also if it stands in a column of its own.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running_sums(values: Column, block: int = 64) -> Column:
    """Sums of an int array up to and with each element.

    Goes block by block: adding to a growing array copies it, which would
    make one pass quadratic.
    """

    def sums(items: Column, first: Column) -> Column:
        return F.aggregate(items, F.array(first), lambda done, v: F.concat(done, F.array(F.element_at(done, -1) + v)))

    def blocks(all_values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(all_values), F.lit(block))
        return F.when(F.size(all_values) > 0, F.transform(starts, lambda s: F.slice(all_values, s, block))).otherwise(F.array().cast("array<array<int>>"))

    def join(parts: Column) -> Column:
        totals = F.transform(parts, lambda p: F.aggregate(p, F.lit(0), lambda s, v: s + v))
        return bind(sums(totals, F.lit(0)), lambda before: F.flatten(F.transform(parts, lambda p, k: F.slice(sums(p, F.get(before, k)), 2, block))))

    return bind(values, lambda v: bind(blocks(v), join))


def number_table(values: list[int]) -> Column:
    """A constant int array that stays one value in the query plan."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<int>")
