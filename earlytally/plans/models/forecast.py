"""Forecast each district's final early vote from its returns to date and the prior cycle's return curve."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earlytally.config import DEFAULT_AS_OF, Cycle
from earlytally.functions.dates import load_date, receipt_date
from earlytally.functions.voters import clean_district
from earlytally.operators.best_ballot import best_ballot_among
from earlytally.operators.counting import union_tables, sum_measures
from earlytally.plans.season import Data, Season

# The most recent days are incomplete due to reporting lag, so the pace is measured this many days before the forecast.
_SETTLING_DAYS = 2
# Smoothing weight: a district with this many prior-cycle ballots weights its own curve and the statewide one equally.
_STATEWIDE_WEIGHT = 200


def final_turnout_forecast(
    spark: SparkSession, data: Data, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Forecast each district's early vote from the loads through `as_of`, alongside the full ledger's `actual` count.

    Returns received before the reporting-lag cutoff (`settled`) are divided by the share of its final count that the
    district had reached at the same point last cycle. Without a prior curve, returns are assumed to be uniformly
    distributed over the early voting period.
    """
    season = Season.of(spark, data, "prior_ballots", "election_cycles")
    cutoff_date = as_of - timedelta(days=_SETTLING_DAYS)
    counts = union_tables(
        [
            _count_current_cycle_returns(season, as_of, cutoff_date),
            _count_prior_cycle_returns(season, cutoff_date),
        ]
    )
    forecast = F.greatest(
        "so_far", F.col("settled") / _expected_return_share(season.cycle, cutoff_date)
    )
    return (
        counts.groupBy(clean_district().alias("district"))
        .agg(
            *sum_measures(
                ["so_far", "settled", "actual", "prior_settled", "prior_final"]
            )
        )
        .select("district", "so_far", forecast.alias("forecast"), "actual")
        .filter("district IS NOT NULL AND actual > 0")
    )


def _count_current_cycle_returns(
    season: Season, as_of: date, cutoff_date: date
) -> DataFrame:
    """Count returns by district code: those loaded by `as_of`, the subset received before the cutoff, and the total."""
    return (
        season.ledger()
        .groupBy("voter_id")
        .agg(
            best_ballot_among(
                load_date() <= as_of, ["district_code"], season.codes
            ).alias("known"),
            best_ballot_among(details=["district_code"], codes=season.codes).alias(
                "final"
            ),
        )
        .selectExpr("stack(2, true, known, false, final) AS (is_known, ballot)")
        .select("is_known", "ballot.*")
        .filter("returned")
        .groupBy("district_code")
        .agg(
            F.count_if("is_known").alias("so_far"),
            F.count_if(F.col("is_known") & (receipt_date() < cutoff_date)).alias(
                "settled"
            ),
            F.count_if(~F.col("is_known")).alias("actual"),
        )
    )


def _count_prior_cycle_returns(season: Season, cutoff_date: date) -> DataFrame:
    received_by_cutoff = receipt_date() <= F.lit(
        season.cycle.same_day_cutoff(cutoff_date)
    )
    returns_by_district = (
        season.prior_best_ballots("district_code")
        .filter("returned")
        .groupBy("district_code")
    )
    return returns_by_district.agg(
        F.count_if(received_by_cutoff).alias("prior_settled"),
        F.count("*").alias("prior_final"),
    )


def _expected_return_share(cycle: Cycle, cutoff_date: date) -> Column:
    """Return the share of a district's final count expected by `cutoff_date`.

    The unpartitioned window spans at most a hundred districts.
    """
    statewide_window = Window.partitionBy()
    statewide_share = F.try_divide(
        F.sum("prior_settled").over(statewide_window),
        F.sum("prior_final").over(statewide_window),
    )
    smoothed_share = (F.col("prior_settled") + _STATEWIDE_WEIGHT * statewide_share) / (
        F.col("prior_final") + _STATEWIDE_WEIGHT
    )
    elapsed_days = max((cutoff_date - cycle.cycle_start).days, 1)
    voting_days = (cycle.election_day - cycle.cycle_start).days + 1
    return F.when(statewide_share > 0, smoothed_share).otherwise(
        elapsed_days / max(voting_days, elapsed_days)
    )
