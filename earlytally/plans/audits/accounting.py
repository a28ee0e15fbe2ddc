"""Reconciliation audits: ledger row dispositions, differences between report totals, and daily restatements."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earlytally.config import DEFAULT_AS_OF, SETTINGS, ReportSettings
from earlytally.functions.ballots import is_live, is_outstanding
from earlytally.functions.dates import load_date, receipt_date
from earlytally.operators import geography
from earlytally.operators.best_ballot import DETAIL_COLUMNS, best_ballot_among
from earlytally.operators.counting import build_key_spine, union_tables, sum_measures
from earlytally.operators.enrichment import VOTER_PLACE, attach_places
from earlytally.operators.trend import series_day
from earlytally.plans.season import Data, Season
from earlytally.workspace import cached, materialize

DISPOSITIONS = (
    "no_election",
    "other_election",
    "not_live",
    "superseded",
    "returned",
    "outstanding",
    "neither",
)


def ledger_funnel(spark: SparkSession, data: Data) -> DataFrame:
    """Count ledger rows by disposition (why excluded, or how counted). The counts sum to the ledger's row count."""
    season = Season.of(spark, data)
    initial_disposition = (
        F.when(F.isnull("election_name"), "no_election")
        .when(F.col("election_name") != season.election, "other_election")
        .when(is_live(season.codes), "superseded")
        .otherwise("not_live")
    )
    final_disposition = F.when(F.col("returned"), "returned").when(
        is_outstanding(season.codes), "outstanding"
    )
    # Count every live row as superseded, then reclassify each voter's best row with a -1/+1 adjustment.
    rows = season.table("ballots").select(
        initial_disposition.alias("fate"), F.lit(1).alias("ledger_rows")
    )
    best_ballots = season.best_ballots("ongoing").withColumn(
        "own_fate", final_disposition.otherwise("neither")
    )
    adjustments = best_ballots.selectExpr(
        "stack(2, 'superseded', -1, own_fate, 1) AS (fate, ledger_rows)"
    )
    return (
        union_tables([rows, adjustments, build_key_spine(spark, "fate", DISPOSITIONS)])
        .groupBy("fate")
        .agg(*sum_measures(["ledger_rows"]))
    )


def report_reconciliation(
    spark: SparkSession,
    data: Data,
    as_of: date = DEFAULT_AS_OF,
    settings: ReportSettings = SETTINGS,
) -> DataFrame:
    """Reconcile each report's returned ballot count against the statewide total.

    Gaps are expected: rollups drop unknown locations and small cells, the daily series ends the day before `as_of`, and
    method counts include undated ballots. A sudden increase in a gap indicates a source data problem.
    """
    season = Season.of(spark, data)
    season.open_for_matching("locality_map", "election_cycles")
    return_date = series_day(receipt_date(), season.cycle.cycle_start, as_of)
    with cached(
        season.match(season.best_ballots(*DETAIL_COLUMNS), VOTER_PLACE)
    ) as matched:
        enriched = attach_places(matched, season.table("locality_map"), season.codes)
        precincts = materialize(
            geography.aggregate_by_precinct(geography.ballot_counts(enriched))
        )
        # The daily series and the cohort do not use the locality map, so count them before that join.
        returns = matched.filter("returned")
        pre_join_counts = materialize(
            returns.agg(
                F.count(return_date).alias("daily"), F.count("*").alias("cohort")
            )
        )
    summary = geography.aggregate_statewide(precincts)
    reports = {
        "precincts": precincts,
        "counties": geography.by_county(precincts),
        "districts": geography.aggregate_by_district(precincts, settings.targets),
        "district_counties": geography.aggregate_by_district_county(
            precincts, settings.min_ballots
        ),
    }
    totals = [
        *(
            report.agg(F.lit(name), *sum_measures(["VotedCount"]))
            for name, report in reports.items()
        ),
        summary.selectExpr("'methods'", "InPersonCount + MailCount"),
        pre_join_counts.unpivot([], pre_join_counts.columns, "report", "found"),
    ]
    actual_totals = union_tables(total.toDF("report", "found") for total in totals)
    comparison = actual_totals.withColumn(
        "expected", summary.select("VotedCount").scalar()
    )
    return comparison.selectExpr(
        "report", "expected", "found", "found - expected AS gap"
    )


def duplicate_key_audit(spark: SparkSession, data: Data) -> DataFrame:
    """List duplicate join keys in the voter file and locality map, with the extra rows each adds to the reports."""
    season = Season.of(spark, data, "voters", "locality_map")
    ballots = season.best_ballots("locality_name")

    def find_duplicate_keys(source: str, key: str) -> DataFrame:
        table = season.table(source).filter(F.isnotnull(key))
        variants = table.groupBy(*table.columns).count()
        key_counts = variants.groupBy(key).agg(
            F.sum("count").alias("copies"), F.count("*").alias("variants")
        )
        duplicates = (
            key_counts.filter("copies > 1")
            .join(ballots.groupBy(key).count(), key, "left")
            .fillna({"count": 0})
        )
        return duplicates.selectExpr(
            f"'{source}' AS source",
            f"CAST({key} AS STRING) AS key_value",
            "copies",
            "variants",
            "count AS ballots",
            "count * (copies - 1) AS extra_rows",
        )

    return union_tables(
        [
            find_duplicate_keys("voters", "voter_id"),
            find_duplicate_keys("locality_map", "locality_name"),
        ]
    )


def daily_restatements(
    spark: SparkSession, data: Data, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare the daily counts published on the morning of `as_of` with the counts after late-arriving rows."""
    season = Season.of(spark, data)
    snapshots = (
        season.ledger()
        .groupBy("voter_id")
        .agg(
            best_ballot_among(load_date() <= as_of, codes=season.codes).alias("first"),
            best_ballot_among(codes=season.codes).alias("final"),
        )
    )

    def return_date(snapshot: str) -> Column:
        day = series_day(
            receipt_date(f"{snapshot}.receipt_ts"), season.cycle.cycle_start, as_of
        )
        return F.when(F.col(f"{snapshot}.returned"), day).alias(f"{snapshot}_day")

    dates = snapshots.select(return_date("first"), return_date("final")).selectExpr(
        "*", "IF(first_day <=> final_day, 0, 1) AS moved"
    )
    unpivoted = dates.selectExpr("""
        stack(
            2,
            first_day, 1, 0, moved, 0,
            final_day, 0, moved, 0, 1
        ) AS (return_date, first_count, added, removed, final_count)
        """)
    return (
        unpivoted.filter("return_date IS NOT NULL")
        .groupBy("return_date")
        .agg(*sum_measures(unpivoted.columns[1:]))
    )
