"""Sensitivity of the early vote's party split to how voters are classified."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlytally.functions.voters import (
    clean_district,
    has_valid_score,
    lean_or_unknown,
    party_lean,
)
from earlytally.operators.joins import find_skewed_keys, salted_left_join
from earlytally.operators.voter_changes import DELETE, ranked_changes
from earlytally.plans.season import Data, Season


def lean_threshold_sweep(
    spark: SparkSession, data: Data, thresholds: Sequence[int] = range(0, 101, 5)
) -> DataFrame:
    """Compute each district's party split of returned ballots at each score threshold, in a single pass."""
    season = Season.of(spark, data, "voters", "locality_map")
    best_ballots = season.best_ballots("district_code", "locality_name").filter(
        "district_code IS NOT NULL"
    )
    # No locality map columns are needed; the join reproduces the fan-out that its duplicate keys cause in the reports.
    ballots = (
        season.match(best_ballots, ["likely_party", "support_score"])
        .join(season.table("locality_map"), "locality_name", "left")
        .withColumn(
            "by_score",
            F.col("likely_party").isin(*season.codes.scored_parties)
            & F.expr("lean != 'Unknown'"),
        )
    )
    dem_counts = [
        F.expr(f"count_if(returned AND by_score AND support_score >= {cutoff})")
        for cutoff in thresholds
    ]
    district_counts = ballots.groupBy(F.col("district_code").alias("CD")).agg(
        F.map_from_arrays(F.lit(list(thresholds)), F.array(*dem_counts)).alias(
            "scores"
        ),
        F.expr("count_if(returned AND NOT by_score AND lean = 'Dem') AS dem_by_code"),
        F.expr("count_if(returned AND lean != 'Unknown') AS known"),
        F.expr("count_if(returned AND lean = 'Unknown') AS unknown"),
    )
    return (
        district_counts.select(
            "*", F.explode("scores").alias("threshold", "dem_by_score")
        )
        .selectExpr(
            "CD",
            "threshold",
            "dem_by_code + dem_by_score AS DemVotedCount",
            "known - dem_by_code - dem_by_score AS RepVotedCount",
            "unknown AS UnknownVotedCount",
        )
        .withColumn("margin", F.expr("DemVotedCount - RepVotedCount"))
    )


def expected_vote_by_district(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate the Dem share of returned ballots from support scores, by district and method."""
    season = Season.of(spark, data, "voters")
    scores = season.profiles("support_score").filter(has_valid_score())
    return (
        season.best_ballots("district_code")
        .filter("returned")
        .join(scores, "voter_id", "left")
        .groupBy(clean_district().alias("district"), "method")
        .agg(
            F.count("*").alias("returned"),
            F.count("support_score").alias("scored"),
            F.expr("coalesce(sum(support_score), 0) / 100 AS expected_dem"),
        )
        .withColumn("dem_share", F.try_divide("expected_dem", "scored"))
    )


def lean_at_receipt(spark: SparkSession, data: Data) -> DataFrame:
    """Count returned ballots by the voter's lean in the voter file, at receipt time, and after all pending changes."""
    season = Season.of(spark, data, "voters", "voter_updates")
    updated_lean = F.when(F.col("change_type") == DELETE, "Unknown").otherwise(
        party_lean(season.codes)
    )
    changes = ranked_changes(
        season.table("voter_updates"), [updated_lean.alias("lean")]
    )
    returns = season.best_ballots().filter("returned")
    # With one ballot per voter, the join never duplicates a change, and max() is enough to select the latest one.
    histories = (
        salted_left_join(
            returns,
            changes,
            "voter_id",
            crowded_right=find_skewed_keys(changes, "voter_id"),
        )
        .groupBy("voter_id")
        .agg(
            F.expr(
                "max(change) FILTER (WHERE change.changed_ts <= receipt_ts) AS in_force"
            ),
            F.max("change").alias("latest"),
        )
    )
    return (
        histories.join(season.profiles("lean"), "voter_id", "left")
        .groupBy(
            lean_or_unknown().alias("lean_on_file"),
            F.coalesce("in_force.lean", lean_or_unknown()).alias("lean_at_receipt"),
            F.coalesce("latest.lean", lean_or_unknown()).alias("lean_latest"),
        )
        .agg(F.count("*").alias("ballots"))
    )
