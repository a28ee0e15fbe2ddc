"""A Parquet layout that enables page-level data skipping for key lookups.

Keys are hashed into a fixed number of buckets (zones), and every file is sorted by zone. Parquet stores min/max
statistics for each page, so a scan filtered by zone skips pages that cannot match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ZONE_COLUMN = "_zone"
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "500"}
_NUM_ZONES = 1024


def sort_by_zone(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the zone column and sort each partition by it, for writing with `SMALL_PAGE_OPTIONS`.

    There is no shuffle, so skewed keys stay spread across partitions.
    """
    return df.withColumn(ZONE_COLUMN, _zone_id(keys)).sortWithinPartitions(ZONE_COLUMN)


def prune_by_zone(
    stored_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `stored_df` to the zones of the keys in `lookup_df`. The result is a superset of the matching rows."""
    zone_ids = [
        str(zone_id)
        for (zone_id,) in lookup_df.select(_zone_id(keys)).distinct().collect()
    ]
    return stored_df.filter(
        f"{ZONE_COLUMN} IN ({', '.join(zone_ids)})" if zone_ids else "false"
    ).drop(ZONE_COLUMN)


def _zone_id(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(_NUM_ZONES)).cast("int")
