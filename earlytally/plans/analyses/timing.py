"""Analyses of ballot return timing and status transitions."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earlytally.config import DEFAULT_AS_OF
from earlytally.functions.ballots import has_status
from earlytally.functions.dates import load_date, receipt_date
from earlytally.functions.voters import has_valid_voter_id, lean_or_unknown
from earlytally.operators.best_ballot import VOTER_ELECTION_KEYS, best_ballot_among
from earlytally.operators.counting import conditional_counts, fill_gaps, running_totals
from earlytally.operators.ranking import histogram, percentiles
from earlytally.operators.trend import series_day
from earlytally.plans.season import Data, Season


def county_daily_trend(
    spark: SparkSession, data: Data, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count daily returns per county before `as_of`, with running totals and a seven-day rolling mean."""
    season = Season.of(spark, data, "voters", "locality_map", "election_cycles")
    start_date = season.cycle.cycle_start
    end_date = as_of - timedelta(days=1)
    measures = {"returned": "true", "dem": "lean = 'Dem'", "rep": "lean = 'Rep'"}
    daily_counts = (
        season.enriched_ballots()
        .withColumn("return_date", series_day(receipt_date(), start_date, as_of))
        .filter(
            F.col("returned")
            & F.isnotnull("county_name")
            & (F.col("return_date") <= end_date)
        )
        .groupBy("county_name", "return_date")
        .agg(*conditional_counts(measures))
    )
    series = fill_gaps(
        daily_counts, ["county_name"], "return_date", start_date, end_date
    )
    totals = running_totals(
        series,
        "return_date",
        {f"cum_{name}": name for name in measures},
        ["county_name"],
    )
    rolling_window = (
        Window.partitionBy("county_name")
        .orderBy("return_date")
        .rowsBetween(-6, Window.currentRow)
    )
    return totals.withColumn("mean_7d", F.avg("returned").over(rolling_window))


def return_timing_percentiles(spark: SparkSession, data: Data) -> DataFrame:
    """Compute exact percentiles of the days from ballot return to the election, by county, method and lean."""
    season = Season.of(spark, data, "voters", "locality_map", "election_cycles")
    group_keys = ["county_name", "method", "lean"]
    lead_days = F.datediff(F.lit(season.cycle.election_day), receipt_date())
    lead_counts = histogram(
        season.enriched_ballots().filter("returned").withColumn("lead", lead_days),
        group_keys,
        "lead",
    )
    percentile_aggs = percentiles("lead", {"p10": 10, "p50": 50, "p90": 90})
    return lead_counts.groupBy(*group_keys).agg(
        F.sum("frequency").alias("returned"), *percentile_aggs
    )


def status_transitions(spark: SparkSession, data: Data) -> DataFrame:
    """Count ballot status transitions across loads, with the distinct voters and mean duration of each."""
    ledger = Season.of(spark, data).table("ballots").filter(has_valid_voter_id())
    # Deduplicate first so the windows sort at most one row per load and status, even for a skewed voter ID.
    status_history = (
        ledger.select(*VOTER_ELECTION_KEYS, "ballot_status", "loaded_ts")
        .dropna()
        .distinct()
    )
    history_window = Window.partitionBy(*VOTER_ELECTION_KEYS).orderBy(
        "loaded_ts", "ballot_status"
    )
    transitions = (
        status_history.withColumn(
            "from_status", F.lag("ballot_status").over(history_window)
        )
        .filter("from_status IS DISTINCT FROM ballot_status")
        .withColumn(
            "days", F.datediff(load_date(), F.lag(load_date()).over(history_window))
        )
        .filter("from_status IS NOT NULL")
    )
    return transitions.groupBy(
        "election_name", "from_status", F.col("ballot_status").alias("to_status")
    ).agg(
        F.count("*").alias("moves"),
        F.count_distinct("voter_id").alias("people"),
        F.avg("days").alias("mean_days"),
    )


def mail_return_curve(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate the Kaplan-Meier share of mail ballots still outstanding on each day after issue, by party lean.

    The event is a return by mail. A ballot is censored if the voter votes in person instead or it is still outstanding
    at the end of election day, so unreturned ballots do not bias the curve toward faster returns.
    """
    season = Season.of(spark, data, "voters", "election_cycles")
    election_day = season.cycle.election_day
    first_issue_date = F.min(
        F.when(has_status(season.codes.issued_statuses), load_date())
    )
    by_voter = season.ledger().filter(has_valid_voter_id()).groupBy("voter_id")
    ballots = by_voter.agg(
        first_issue_date.alias("issued"),
        best_ballot_among(codes=season.codes).alias("best"),
    )

    received_date = receipt_date("best.receipt_ts")
    voted_in_time = F.col("best.returned") & (received_date <= election_day)
    duration = F.datediff(
        F.when(voted_in_time, received_date).otherwise(election_day), "issued"
    )
    returned_by_mail = voted_in_time & (F.col("best.method") == "Mail")
    lean_window = Window.partitionBy("lean")
    return (
        ballots.filter(F.col("issued") <= election_day)
        .join(season.profiles("lean"), "voter_id", "left")
        .groupBy(
            lean_or_unknown().alias("lean"),
            F.greatest(duration, F.lit(0)).alias("days"),
        )
        .agg(
            F.count_if(returned_by_mail).alias("returned"),
            F.count_if(~returned_by_mail).alias("censored"),
        )
        .withColumn(
            "at_risk",
            F.sum(F.expr("returned + censored")).over(
                lean_window.orderBy(F.desc("days"))
            ),
        )
        .withColumn(
            "still_out",
            F.product(F.expr("1 - returned / at_risk")).over(
                lean_window.orderBy("days")
            ),
        )
        .select("lean", "days", "at_risk", "returned", "censored", "still_out")
    )
