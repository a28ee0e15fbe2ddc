"""Exact row numbers and percentiles within groups, without sorting an entire group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earlytally.operators.joins import join_null_safe
from earlytally.workspace import materialize, materialize_as_table


def number_rows(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Add `position` (the 1-based row number by `order_cols` within each group) and `group_size`.

    Range partitioning spreads a large group over many tasks. Each partition numbers its own rows, and a window over
    the partition row counts gives the offsets. `order_cols` should be unique within a group, because ties cannot be
    split across partitions. Range boundaries are sampled, so the rows are materialized before being read twice.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_cols).sortWithinPartitions(
        *group_cols, *order_cols
    )
    index_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    indexed = materialize(partitioned.withColumns(index_cols))
    group_window = Window.partitionBy(*group_cols)
    preceding_rows = F.sum("_rows").over(group_window.orderBy("_range")) - F.col(
        "_rows"
    )
    offsets = (
        indexed.groupBy("_range", *group_cols)
        .agg(F.count("*").alias("_rows"), F.min("_place").alias("_first"))
        .select(
            "_range",
            *group_cols,
            (preceding_rows - F.col("_first") + 1).alias("_offset"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    with_offsets = join_null_safe(
        indexed, materialize_as_table(offsets), ["_range", *group_cols]
    )
    return with_offsets.selectExpr(
        *df.columns, "_place + _offset AS position", "group_size"
    )


def histogram(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Count rows per group and value of a low-cardinality column, such as a number of days.

    `frequency` is the row count, `at_or_below` the cumulative count and `valued` the group's non-null count.
    Null values get a `frequency` but are excluded from the other two counts.
    """
    group_window = Window.partitionBy(*group_cols)
    non_null_count = F.sum(F.when(F.isnotnull(value_col), F.col("frequency")))
    return (
        df.groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("frequency"))
        .withColumn("at_or_below", non_null_count.over(group_window.orderBy(value_col)))
        .withColumn("valued", non_null_count.over(group_window))
    )


def percentiles(value_col: str, percents: Mapping[str, int]) -> list[Column]:
    """Build a nearest-rank percentile aggregate over a `histogram` for each entry in `percents`."""
    return [
        F.expr(
            f"min({value_col}) FILTER (WHERE 100 * at_or_below >= {percent} * valued) AS {name}"
        )
        for name, percent in percents.items()
    ]
