"""End-to-end daily pipeline, from file ingestion to published reports."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from earlytally.config import DEFAULT_AS_OF, DEFAULT_RUN_TIME, SETTINGS, ReportSettings
from earlytally.operators.counting import union_tables
from earlytally.plans.loads.ledger import (
    ledger_file_load,
    loaded_ledger,
    quarantined_lines,
)
from earlytally.plans.reports.refresh import dashboard_refresh
from earlytally.plans.season import Data, Season
from earlytally.workspace import resolve_output_dir

INTERNAL, PUBLIC = "internal", "reports"


def delivered_files_refresh(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    run_time: datetime = DEFAULT_RUN_TIME,
    settings: ReportSettings = SETTINGS,
) -> DataFrame:
    """Ingest the delivered files into the stored ledger, publish all reports from it, and return an output summary.

    The ledger and its quarantine contain voter records and are written under `internal`; only `reports` may be made
    public.
    """
    season = Season.of(spark, data)
    out_dir = resolve_output_dir(spark, out_dir, "morning")
    internal_dir = f"{out_dir}/{INTERNAL}"
    ledger_file_load(spark, season, internal_dir)
    internal_tables = {
        "ledger": loaded_ledger(spark, internal_dir),
        "quarantine": quarantined_lines(spark, internal_dir),
    }
    season = season.with_table("ballots", internal_tables["ledger"])
    report_summary = dashboard_refresh(
        spark, season, f"{out_dir}/{PUBLIC}", as_of, run_time, settings
    )
    row_counts = (
        df.selectExpr(f"'{name}' AS output", "count(*) AS records")
        for name, df in internal_tables.items()
    )
    return union_tables([report_summary, *row_counts])
