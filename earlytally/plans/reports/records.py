"""Internal record-level tables that the reports are aggregated from."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlytally.operators.best_ballot import DETAIL_COLUMNS
from earlytally.operators.elections import (
    active_election,
    activity_by_election,
    require_election,
)
from earlytally.plans.season import Data, Season
from earlytally.sources.schemas import BALLOT_RECORD
from earlytally.workspace import materialize


def election_activity(spark: SparkSession, data: Data) -> DataFrame:
    """List the elections in the ledger, flagging whether each is active and has cycle settings."""
    season = Season.of(spark, data)
    activity = materialize(activity_by_election(season.table("ballots")))
    active_name = require_election(active_election(activity, "latest_receipt"))
    return activity.join(
        season.table("election_cycles"), "election_name", "left"
    ).select(
        *activity.columns,
        (F.col("election_name") == active_name).alias("active"),
        F.isnotnull("election_day").alias("configured"),
        "election_day",
        "cycle_start",
    )


def best_ballot_per_voter(spark: SparkSession, data: Data) -> DataFrame:
    """Deduplicate the election's ledger to one record per voter, keeping the one with the most resolved status."""
    season = Season.of(spark, data)
    best_df = season.best_ballots(*DETAIL_COLUMNS).withColumn(
        "election_name", F.lit(season.election).cast("string")
    )
    return best_df.select(*BALLOT_RECORD, "status_priority", "returned")


def enriched_ballots(spark: SparkSession, data: Data) -> DataFrame:
    """Return each best ballot with its geography, party lean, method and status, including those with no matching voter."""
    geo_columns = ("county_name", "precinct_name", "district_code")
    ballot_columns = ("receipt_ts", "lean", "method", "returned", "outstanding")
    return (
        Season.of(spark, data)
        .enriched_ballots()
        .select("voter_id", "voter_file_id", *geo_columns, *ballot_columns)
    )


def voter_profiles(spark: SparkSession, data: Data) -> DataFrame:
    """Return one record per registered voter, with party lean, race group and normalized district."""
    return Season.of(spark, data).profiles(
        "county_name", "precinct_name", "district", "lean", "race", "support_score"
    )
