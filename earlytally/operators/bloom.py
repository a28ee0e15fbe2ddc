"""A distributed Bloom filter stored as a table, so it is built and probed in parallel and scales beyond one machine.

Each id sets a few bits within a single 64-bit word (Putze, Sanders and Singler, "Cache-, hash- and space-efficient
Bloom filters", 2007). Each row stores one word, and a lookup is an equi-join on uniformly distributed keys.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlytally.session import get_shuffle_partitions

# About 2 bytes per member, with a false positive rate of about 0.8%.
_MEMBERS_PER_WORD = 5
_BITS_PER_MEMBER = 6
_MIN_WORDS = 64
_MIN_WORDS_PER_FILE = 10_000


def write_filter(ids: DataFrame, column: str, members: int, path: str) -> None:
    """Build a Bloom filter sized for about `members` distinct ids and write it as a new Parquet table."""
    n_words = max(_MIN_WORDS, math.ceil(members / _MEMBERS_PER_WORD))
    masks_df = ids.select(_word_index(column, n_words), _bit_mask(column).alias("bits"))
    n_files = min(
        math.ceil(n_words / _MIN_WORDS_PER_FILE),
        get_shuffle_partitions(ids.sparkSession),
    )
    bloom_df = (
        masks_df.repartition(n_files, "word")
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    # Parquet v2 delta-encodes integers, so the sorted word indices take almost no space.
    writer = (
        bloom_df.sortWithinPartitions("word")
        .withColumn("words", F.lit(n_words).cast("long"))
        .write
    )
    writer.option("parquet.writer.version", "PARQUET_2_0").parquet(path)


def probe_filter(df: DataFrame, column: str, path: str, output_col: str) -> DataFrame:
    """Add a boolean `output_col` that is false if the id is definitely not in the stored filter, and true otherwise."""
    bloom_df = df.sparkSession.read.schema(
        "word bigint, bits bigint, words bigint"
    ).parquet(path)
    first_row = bloom_df.first()
    joined_df = df.select(
        "*", _word_index(column, first_row.words if first_row else 1)
    ).join(bloom_df, "word", "left")
    all_bits_set = (
        F.col("bits").bitwiseAND(_bit_mask(column)).eqNullSafe(_bit_mask(column))
    )
    return joined_df.select(*df.columns, all_bits_set.alias(output_col))


def _word_index(column: str, n_words: int) -> Column:
    return F.expr(f"pmod(xxhash64({column}), {n_words}L) AS word")


def _bit_mask(column: str) -> Column:
    """Build an id's bit mask, using 6-bit slices of a second hash as bit positions within the word."""
    positions = (
        f"CAST(shiftright(xxhash64({column}, 1), {6 * bit}) & 63 AS INT)"
        for bit in range(_BITS_PER_MEMBER)
    )
    return F.expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))
