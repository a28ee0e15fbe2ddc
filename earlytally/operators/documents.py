"""Nested, single-row documents for the dashboard.

Each document is assembled in a single task, so it only includes tables whose size is bounded by the state's geography
(district- or county-level rows). The precinct table grows with the electorate and is always published as a table.
"""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earlytally.config import Cycle, ReportSettings
from earlytally.operators.cohorts import COHORTS, RACE_COLUMNS, STATEWIDE
from earlytally.operators.counting import union_tables

# These fields apply only to the same-day cycle. All other fields are published even when null.
SAME_DAY_FIELDS = ("through", "days_out")


def collect_as_arrays(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Collect `tables` into a single row with one array of structs per table, sorted by its leading columns."""
    records = union_tables(
        table.select(F.struct("*").alias(name)) for name, table in tables.items()
    )
    return records.agg(
        *(F.sort_array(F.collect_list(name)).alias(name) for name in tables)
    )


def nest_districts(
    districts: DataFrame, cells: DataFrame, settings: ReportSettings
) -> DataFrame:
    return collect_as_arrays({"districts": districts, "by_county": cells}).select(
        _targets(settings),
        F.lit(settings.min_ballots).alias("min_ballots"),
        "districts",
        "by_county",
    )


def nest_cohorts(
    comparison: DataFrame, cycle: Cycle, as_of: date, settings: ReportSettings
) -> DataFrame:
    """Nest race counts by cycle, then by district. Only the same-day cycle has `through` and `days_out`."""
    race_counts = F.struct(*RACE_COLUMNS)
    is_statewide = F.col("scope") == STATEWIDE
    is_same_day = F.col("cohort") == "SAME"
    per_cycle = comparison.groupBy("cohort", "cycle_key", "label").agg(
        F.max(F.when(is_statewide, race_counts)).alias("statewide"),
        F.sort_array(
            F.collect_list(F.when(~is_statewide, F.struct("scope", race_counts)))
        ).alias("districts"),
    )
    entries = per_cycle.select(
        F.array_position(F.lit(list(COHORTS)), F.col("cohort")).alias("place"),
        "cycle_key",
        "label",
        "statewide",
        "districts",
        F.when(is_same_day, _text(cycle.same_day_cutoff(as_of))).alias("through"),
        F.when(is_same_day, cycle.days_out(as_of)).alias("days_out"),
    )

    def build_cycle_struct(entry: Column) -> Column:
        nested = entry.withField("districts", F.map_from_entries(entry["districts"]))
        return nested.dropFields("place", "cycle_key")

    return collect_as_arrays({"entries": entries}).select(
        _text(cycle.current_key).alias("current"),
        _text(cycle.baseline_key).alias("baseline"),
        _text(cycle.extra_key).alias("statewide_extra"),
        _text(cycle.sameday_key).alias("sameday"),
        _targets(settings),
        F.map_from_arrays(
            "entries.cycle_key", F.transform("entries", build_cycle_struct)
        ).alias("cycles"),
    )


def build_run_metadata(
    spark: SparkSession, cycle: Cycle, run_time: datetime, settings: ReportSettings
) -> DataFrame:
    """Build a single row recording which election the reports cover and when they were generated."""
    fields = {
        "last_updated": run_time.strftime("%Y-%m-%d %H:%M"),
        "source": settings.source_name,
        "election_name": cycle.election_name,
        "election_label": (
            settings.default_label if cycle.label is None else cycle.label
        ),
        "election_day": cycle.election_day,
        "cycle_start": cycle.cycle_start,
    }
    return spark.range(1, numPartitions=1).select(
        *(_text(value).alias(name) for name, value in fields.items())
    )


def _text(value: str | date | None) -> Column:
    return F.lit(value).cast("string")


def _targets(settings: ReportSettings) -> Column:
    return F.lit(list(settings.targets)).cast("array<string>").alias("targets")
