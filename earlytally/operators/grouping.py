"""Aggregation on high-cardinality, nearly unique keys with bounded task sizes."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlytally.operators.joins import find_skewed_keys
from earlytally.session import get_shuffle_partitions

_ROWS_PER_TASK = 1_000_000


def repartition_and_aggregate(
    df: DataFrame, key: str, *aggregates: Column, rows_per_task: int = _ROWS_PER_TASK
) -> DataFrame:
    """Compute `df.groupBy(key).agg(*aggregates)` with a partition count that scales with the row count.

    A plain aggregation holds every key of an input split in memory for a partial aggregation that merges little. After
    the shuffle, AQE sizes tasks by compressed bytes, which greatly underestimates memory use. This function
    repartitions first instead, and uses map-side partial aggregation only for skewed keys.

    `df` is counted and sampled eagerly, so it should be cheap to recompute.
    """
    row_count = df.count()
    if row_count <= rows_per_task:
        return df.groupBy(key).agg(*aggregates)
    num_partitions = max(
        get_shuffle_partitions(df.sparkSession), math.ceil(row_count / rows_per_task)
    )
    # Unlike a timestamp or NaN, a hash round-trips through Python unchanged, and it is never null.
    key_hash = F.xxhash64(key)
    skewed_hashes = find_skewed_keys(
        df.select(key_hash.alias("hash")), "hash", num_partitions
    )
    non_skewed = (
        df.filter(~key_hash.isin(skewed_hashes))
        .repartition(num_partitions, key)
        .groupBy(key)
        .agg(*aggregates)
    )
    if not skewed_hashes:
        return non_skewed
    return non_skewed.unionByName(
        df.filter(key_hash.isin(skewed_hashes)).groupBy(key).agg(*aggregates)
    )
