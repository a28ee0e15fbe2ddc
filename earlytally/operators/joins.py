"""Salted joins for skewed keys and null-safe joins for nullable keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlytally.session import get_shuffle_partitions

# Rows per key are estimated from a sample. A key estimated below _MIN_SKEWED_ROWS is never treated as skewed.
_SAMPLE_RATE = 0.002
_MIN_SKEWED_ROWS = 20_000
_MIN_SALTS = 64


def find_skewed_keys(
    df: DataFrame, key: str, num_partitions: int | None = None
) -> list:
    """Return the values of `key`, including null, that would each fill at least half an average shuffle partition.

    Sampling only affects how a join is partitioned; a missed key is still joined correctly. Pass
    `num_partitions` if the shuffle's partition count differs from the session setting.
    """
    num_partitions = num_partitions or get_shuffle_partitions(df.sparkSession)
    sample = df.select(key).sample(_SAMPLE_RATE, seed=0)
    frequent_keys = (
        sample.groupBy(key)
        .count()
        .filter(F.col("count") >= _MIN_SKEWED_ROWS * _SAMPLE_RATE)
    )
    # At most 2 * num_partitions keys can each fill half a partition, so this limit drops no skewed key.
    top_keys = frequent_keys.orderBy(F.desc("count")).take(2 * num_partitions)
    skew_threshold = sample.count() / num_partitions / 2 if top_keys else 0
    return [value for value, count in top_keys if count >= skew_threshold]


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    crowded_left: Sequence = (),
    crowded_right: Sequence = (),
) -> DataFrame:
    """Compute `left.join(right, key, "left")`, salting each side's skewed keys (see `find_skewed_keys`).

    AQE cannot split skewed partitions on the right side of a left join or directly after an aggregation, and every
    join to the voter file has that shape. Any key in `crowded_right` that occurs in `left` must also occur in
    `right`. With no skewed keys, this is a plain left join.
    """
    crowded_right = [value for value in crowded_right if value is not None]
    num_salts = max(_MIN_SALTS, get_shuffle_partitions(left.sparkSession))
    join_keys = [key]
    if crowded_left:
        is_skewed = _isin_null_safe(key, crowded_left)
        left = left.withColumn("_left_salt", _assign_salt(left, is_skewed, num_salts))
        right = right.filter(F.isnotnull(key)).withColumn(
            "_left_salt", _explode_salts(is_skewed, num_salts)
        )
        join_keys.append("_left_salt")
    if not crowded_right:
        return left.join(right, join_keys, "left").drop("_left_salt")

    is_skewed = _isin_null_safe(key, crowded_right)
    left = left.withColumn("_right_salt", _explode_salts(is_skewed, num_salts))
    right = right.withColumns(
        {
            "_right_salt": _assign_salt(right, is_skewed, num_salts),
            "_matched": F.lit(True),
        }
    )
    # Skewed keys always have a match, so replicas that hit an empty salt bucket must not be emitted as unmatched rows.
    joined = left.join(right, [*join_keys, "_right_salt"], "left").filter(
        F.col("_matched") | ~is_skewed
    )
    return joined.drop("_left_salt", "_right_salt", "_matched")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns of `left`."""
    aliases = {key: f"_other_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _isin_null_safe(key: str, values: Sequence) -> Column:
    non_null_values = [value for value in values if value is not None]
    return F.when(F.isnull(key), None in values).otherwise(
        F.col(key).isin(non_null_values)
    )


def _assign_salt(df: DataFrame, is_skewed: Column, num_salts: int) -> Column:
    # The partition id spreads exact duplicates across salts. Unlike a random number, it is stable across task retries.
    return F.when(
        is_skewed, F.pmod(F.hash(F.spark_partition_id(), *df.columns), F.lit(num_salts))
    ).otherwise(0)


def _explode_salts(is_skewed: Column, num_salts: int) -> Column:
    return F.explode(
        F.sequence(F.lit(0), F.when(is_skewed, num_salts - 1).otherwise(0))
    )
