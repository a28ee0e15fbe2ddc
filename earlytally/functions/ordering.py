"""Sort keys encoded as struct fields, so that `min` over the struct selects the first row of a group.

Unlike a ranking window, `min` is a mergeable aggregate: it pre-aggregates skewed keys before the shuffle, combines with
other aggregates, and works unchanged on streams and on stored partial results. Structs compare ascending with nulls
first, so each helper prepends an is-null flag to sort nulls last.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def asc_nulls_last_keys(name: str) -> list[Column | str]:
    return [_nulls_last(name), name]


def desc_integer_keys(name: str) -> list[Column]:
    """Return descending sort keys for an integer, omitting its value. Bitwise NOT, unlike negation, cannot overflow."""
    return [_nulls_last(name), F.expr(f"~{name} AS {name}_reversed")]


def desc_timestamp_keys(name: str) -> list[Column | str]:
    """Return descending sort keys for a TIMESTAMP_NTZ column."""
    return [
        _nulls_last(name),
        F.expr(f"TIMESTAMP_NTZ '1970-01-01' - {name} AS {name}_reversed"),
        name,
    ]


def _nulls_last(name: str) -> Column:
    return F.expr(f"{name} IS NULL AS {name}_missing")
