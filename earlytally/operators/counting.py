"""Helpers for additive measures: conditional counts, grouped sums and running totals."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def indicator_exprs(conditions: Mapping[str, str]) -> list[str]:
    """Build a 0/1 indicator expression for each named SQL condition."""
    return [
        f"IF({condition}, 1L, 0L) AS {name}" for name, condition in conditions.items()
    ]


def conditional_counts(conditions: Mapping[str, str]) -> list[Column]:
    """Build a `count_if` aggregate for each named SQL condition."""
    return [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]


def sum_measures(measures: Iterable[str]) -> list[Column]:
    """Build a sum aggregate for each measure, keeping its name and coalescing null to 0."""
    return [F.expr(f"coalesce(sum({name}), 0L) AS {name}") for name in measures]


def checksum(columns: Sequence[str]) -> Column:
    """Build a checksum aggregate over `columns` that is sensitive to values and duplicates, but not to row order."""
    # xxhash64 skips nulls, so also hash a null flag for each column.
    return F.sum(
        F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(28, 0)")
    ).cast("string")


def running_totals(
    series: DataFrame,
    order_col: str,
    totals: Mapping[str, str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum for each entry in `totals`, which maps output column names to measures.

    Each series is processed in a single task, so it must be pre-aggregated, for example to one row per day.
    """
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return series.withColumns(
        {name: F.sum(measure).over(window) for name, measure in totals.items()}
    )


def fill_gaps(
    series: DataFrame,
    group_cols: Sequence[str],
    step_col: str,
    first: date | int,
    last: date | int,
) -> DataFrame:
    """Zero-fill each series so that it has a row for every date or integer from `first` through `last`.

    `series` must be unique on `group_cols` and `step_col`, lie within that range, and otherwise contain only measures.
    """
    window = Window.partitionBy(*group_cols).orderBy(step_col)
    start = F.when(F.lag(step_col).over(window).isNull(), first).otherwise(
        F.col(step_col)
    )
    end = F.coalesce(F.lead(step_col).over(window) - 1, F.lit(last))
    measures = [name for name in series.columns if name not in (*group_cols, step_col)]
    zero_fill_exprs = [
        f"IF(_step = {step_col}, {name}, 0) AS {name}" for name in measures
    ]
    exploded = series.withColumn("_steps", F.sequence(start, end)).withColumn(
        "_step", F.explode("_steps")
    )
    return exploded.selectExpr(*group_cols, f"_step AS {step_col}", *zero_fill_exprs)


def to_signed_deltas(
    df: DataFrame, new_col: str, old_col: str, keep: Sequence[str]
) -> DataFrame:
    """For each changed row, emit the new value with `sign` 1 and the old value with `sign` -1, skipping nulls."""
    return (
        df.filter(f"{new_col} IS DISTINCT FROM {old_col}")
        .selectExpr(
            *keep, f"stack(2, 1, {new_col}, -1, {old_col}) AS (sign, {new_col})"
        )
        .filter(f"{new_col} IS NOT NULL")
    )


def build_key_spine(spark: SparkSession, name: str, values: Iterable) -> DataFrame:
    """Build one row per value in a small key set. Union it with a table before aggregating to retain empty groups."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(name)
    )


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union `tables` by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
