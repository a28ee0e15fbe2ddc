"""Array and text expressions for operators implemented with only Spark built-in functions."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it for every element of an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Return the inclusive prefix scan (by default, the cumulative sum) of an array of non-negative integers.

    Each pass doubles the span that an element covers. Appending totals one by one would copy the array per element.
    """

    def scan_step(totals: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            totals,
            lambda total, i: combine(
                total, F.coalesce(F.get(totals, i - stride), F.lit(0))
            ),
        )

    def scan(initial: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(initial) + 1).cast("int")),
            initial,
            scan_step,
        )

    return let(values, scan)


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of `text`, treating null as an empty string."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))
