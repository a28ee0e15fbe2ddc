"""Checks on daily loads and pending voter-file changes, to run before new data reaches the reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earlytally.functions.dates import load_date
from earlytally.operators.counting import conditional_counts, union_tables, sum_measures
from earlytally.operators.voter_changes import UPSERT, ranked_changes
from earlytally.plans.season import Data, Season
from earlytally.sources.schemas import BALLOT_RECORD


def load_health(
    spark: SparkSession, data: Data, least_share: float = 0.5, as_of: date | None = None
) -> DataFrame:
    """Count total and new rows in each daily load, and flag sharp week-over-week drops in reporting offices.

    A row is new only the first time its record is loaded, so a resent file appears as a large load with no new rows.
    Reporting has weekly seasonality, so each load is compared with the same weekday a week earlier. It is `suspect` if
    the number of offices reporting new rows falls below `least_share` of that day's.

    Every date from the first load through the later of the last load and `as_of` gets a row, even if no data arrived.
    """
    ballots = (
        Season.of(spark, data).table("ballots").withColumn("load_date", load_date())
    )
    first_loads = ballots.groupBy(*BALLOT_RECORD).agg(
        F.min("load_date").alias("load_date")
    )
    loads = ballots.groupBy("load_date").agg(F.count("*").alias("ledger_rows"))
    date_spine = F.sequence(
        F.min("load_date"), F.greatest(F.max("load_date"), F.lit(as_of))
    )
    counts = [
        loads,
        loads.select(F.explode(date_spine).alias("load_date")),
        first_loads.groupBy("load_date").agg(
            F.count("*").alias("new_rows"),
            F.count_distinct("locality_name").alias("offices"),
        ),
    ]
    prior_week_window = (
        Window.partitionBy(F.dayofweek("load_date"))
        .orderBy(F.unix_date("load_date"))
        .rangeBetween(-7, -7)
    )
    return (
        union_tables(counts)
        .groupBy("load_date")
        .agg(*sum_measures(["ledger_rows", "new_rows", "offices"]))
        .withColumn(
            "offices_week_before",
            F.coalesce(F.max("offices").over(prior_week_window), F.lit(0)),
        )
        .withColumn(
            "suspect", F.col("offices") < least_share * F.col("offices_week_before")
        )
    )


def registration_flows(spark: SparkSession, data: Data) -> DataFrame:
    """Count the voters each county gains and loses once the pending voter-file changes are applied.

    Reports take a ballot's county from the voter file, so these flows shift county counts even without new ballots.
    """
    season = Season.of(spark, data)
    changes = ranked_changes(season.table("voter_updates"), ["county_name"])
    latest_changes = changes.groupBy("voter_id").agg(F.max("change").alias("change"))
    existing_voters = season.profiles("county_name").withColumn("on_file", F.lit(True))
    changed_voters = latest_changes.join(
        existing_voters, "voter_id", "left"
    ).selectExpr(
        "on_file IS NOT NULL AS before",
        f"change.change_type = '{UPSERT}' AS after",
        "county_name AS old_county",
        "change.county_name AS new_county",
    )
    flows = changed_voters.filter(
        "before != after OR (before AND old_county IS DISTINCT FROM new_county)"
    ).selectExpr(
        """
        stack(
            2,
            new_county, CASE WHEN after THEN IF(before, 'moved_in', 'registered') END,
            old_county, CASE WHEN before THEN IF(after, 'moved_out', 'removed') END
        ) AS (county_name, flow)
        """
    )
    conditions = {
        flow: f"flow = '{flow}'"
        for flow in ("registered", "moved_in", "moved_out", "removed")
    }
    county_counts = (
        flows.filter("flow IS NOT NULL")
        .groupBy("county_name")
        .agg(*conditional_counts(conditions))
    )
    return county_counts.withColumn(
        "net", F.expr("registered + moved_in - moved_out - removed")
    )
