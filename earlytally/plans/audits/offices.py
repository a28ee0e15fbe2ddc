"""Completeness, timeliness and regularity audits for each reporting office."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earlytally.functions.ballots import is_returned
from earlytally.functions.dates import load_date, receipt_date
from earlytally.functions.voters import clean_district
from earlytally.operators.counting import fill_gaps, union_tables
from earlytally.operators.ranking import histogram, percentiles
from earlytally.plans.season import Data, Season


def locality_data_quality(spark: SparkSession, data: Data) -> DataFrame:
    """Check each office's best ballots for unmatched voters, missing or out-of-range dates and invalid districts."""
    season = Season.of(spark, data, "voters", "election_cycles")
    registered = (
        season.table("voters")
        .select("voter_id")
        .distinct()
        .withColumn("registered", F.lit(True))
    )
    checks = {
        "unmatched": F.isnull("registered"),
        "undated": F.isnotnull("method") & F.isnull("receipt_ts"),
        "before_start": receipt_date() < season.cycle.cycle_start,
        "after_election": receipt_date() > season.cycle.election_day,
        "bad_district": F.isnull(clean_district()),
    }
    return (
        season.best_ballots("district_code", "locality_name")
        .join(registered, "voter_id", "left")
        .groupBy("locality_name")
        .agg(
            F.count("*").alias("ballots"),
            *(F.count_if(failed).alias(name) for name, failed in checks.items()),
        )
        .withColumn("match_rate", F.expr("(ballots - unmatched) / ballots"))
    )


def reporting_lag(spark: SparkSession, data: Data) -> DataFrame:
    """Summarize each office's lag in days from receiving a ballot to first reporting it, ignoring resent rows."""
    season = Season.of(spark, data)
    office_keys = ["election_name", "locality_name"]
    first_reports = (
        season.table("ballots")
        .filter(F.isnotnull("election_name") & is_returned(season.codes))
        .groupBy(*office_keys, "voter_id", "ballot_status", "receipt_ts")
        .agg(F.min("loaded_ts").alias("loaded_ts"))
    )
    lag_days = F.datediff(load_date(), receipt_date())
    lag_counts = histogram(
        first_reports.withColumn("lag", F.when(lag_days >= 0, lag_days)),
        office_keys,
        "lag",
    )
    return lag_counts.groupBy(*office_keys).agg(
        F.sum("frequency").alias("reports"),
        F.expr("sum(IF(lag IS NULL, frequency, 0)) AS future_dated"),
        F.expr("sum(lag * frequency) / max(valued) AS mean_lag"),
        *percentiles("lag", {"p90_lag": 90}),
        F.max("lag").alias("max_lag"),
    )


def locality_reporting_gaps(
    spark: SparkSession, data: Data, min_days: int = 3
) -> DataFrame:
    """Find gaps of at least `min_days` consecutive early-voting days in which a mapped office recorded no returns."""
    season = Season.of(spark, data, "locality_map", "election_cycles")
    start_date = season.cycle.cycle_start
    end_date = season.cycle.election_day
    offices = season.table("locality_map").select("locality_name").dropna()
    returns = season.best_ballots("locality_name").filter(
        F.col("returned") & receipt_date().between(start_date, end_date)
    )
    # Add sentinel dates just outside the range so that gaps at either end are detected.
    sentinel_dates = F.explode(
        F.lit([start_date - timedelta(days=1), end_date + timedelta(days=1)])
    )
    active_days = union_tables(
        [
            returns.select("locality_name", receipt_date().alias("day")),
            offices.withColumn("day", sentinel_dates),
        ]
    )
    next_active_day = F.lead("day").over(
        Window.partitionBy("locality_name").orderBy("day")
    )
    return (
        active_days.distinct()
        .join(offices, "locality_name", "left_semi")
        .select(
            "locality_name",
            F.date_add("day", 1).alias("gap_start"),
            F.date_sub(next_active_day, 1).alias("gap_end"),
        )
        .withColumn("days", F.datediff("gap_end", "gap_start") + 1)
        .filter(F.col("days") >= min_days)
    )


def daily_volume_anomalies(
    spark: SparkSession, data: Data, limit: float = 3.0
) -> DataFrame:
    """Find daily county return counts whose absolute Pearson residual against the statewide pattern exceeds `limit`.

    A backlog entered on a single day appears as a spike after several low-volume days.
    """
    season = Season.of(spark, data, "voters", "locality_map", "election_cycles")
    start_date = season.cycle.cycle_start
    end_date = season.cycle.election_day
    daily_counts = (
        season.enriched_ballots()
        .filter(
            F.col("returned")
            & F.isnotnull("county_name")
            & receipt_date().between(start_date, end_date)
        )
        .groupBy("county_name", receipt_date().alias("return_date"))
        .agg(F.count("*").alias("observed"))
    )
    date_window = Window.partitionBy("return_date")
    return (
        fill_gaps(daily_counts, ["county_name"], "return_date", start_date, end_date)
        .withColumn(
            "in_county", F.sum("observed").over(Window.partitionBy("county_name"))
        )
        .withColumns(
            {
                "on_day": F.sum("observed").over(date_window),
                "in_all": F.sum("in_county").over(date_window),
            }
        )
        .selectExpr(
            "county_name",
            "return_date",
            "observed",
            "CAST(in_county AS DOUBLE) * on_day / in_all AS expected",
        )
        .withColumn(
            "residual", F.expr("try_divide(observed - expected, sqrt(expected))")
        )
        .filter(F.abs("residual") > limit)
    )
