"""The daily ballot return time series and the metadata identifying the run that produced a set of reports."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from earlytally.config import DEFAULT_AS_OF, DEFAULT_RUN_TIME, SETTINGS, ReportSettings
from earlytally.operators.documents import build_run_metadata
from earlytally.operators.trend import daily_series, return_counts
from earlytally.plans.season import Data, Season
from earlytally.sinks.outputs import write_report
from earlytally.workspace import resolve_output_dir


def daily_trend(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish `daily`: daily and cumulative returns by method and party lean, through the day before `as_of`."""
    season = Season.of(spark, data)
    season.open_for_matching("election_cycles")
    report = daily_series(
        return_counts(season.match(season.best_ballots())),
        season.cycle.cycle_start,
        as_of,
    )
    return write_report(report, resolve_output_dir(spark, out_dir, "reports"), "daily")


def run_metadata(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    settings: ReportSettings = SETTINGS,
) -> DataFrame:
    """Publish `metadata`: the election that the reports cover, its dates and the run timestamp."""
    report = build_run_metadata(spark, Season.of(spark, data).cycle, run_time, settings)
    return write_report(
        report, resolve_output_dir(spark, out_dir, "reports"), "metadata"
    )
