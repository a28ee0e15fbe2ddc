"""Screen contact lists for people who have already voted."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from earlytally.operators.bloom import probe_filter, write_filter
from earlytally.plans.season import Data, Season
from earlytally.sinks.outputs import write_and_swap
from earlytally.workspace import cached, resolve_output_dir


def already_voted_filter(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Write a Bloom filter of voters who have returned a ballot, then screen the voter file against it."""
    season = Season.of(spark, data)
    out_dir = resolve_output_dir(spark, out_dir, "screening")
    with cached(
        season.best_ballots()
        .filter("returned AND voter_id IS NOT NULL")
        .select("voter_id")
    ) as voted_df:
        write_and_swap(
            spark,
            out_dir,
            "already_voted",
            partial(write_filter, voted_df, "voter_id", voted_df.count()),
        )
    return screen_contacts(
        season.table("voters").select("voter_id").dropna().distinct(), out_dir
    )


def screen_contacts(contacts_df: DataFrame, out_dir: str) -> DataFrame:
    """Add a `maybe_voted` flag by voter ID, with no false negatives and a false positive rate of about 1%."""
    return probe_filter(
        contacts_df, "voter_id", f"{out_dir}/already_voted", "maybe_voted"
    )
