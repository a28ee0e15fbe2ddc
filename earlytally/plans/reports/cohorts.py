"""Early voter counts by race, compared with past cycles and with registered voters."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from earlytally.config import DEFAULT_AS_OF, SETTINGS, ReportSettings
from earlytally.errors import MissingSettingsError
from earlytally.operators import cohorts
from earlytally.operators.documents import SAME_DAY_FIELDS, nest_cohorts
from earlytally.plans.season import Data, Season
from earlytally.sinks.outputs import write_report
from earlytally.workspace import resolve_output_dir


def cohort_members(
    spark: SparkSession, data: Data, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return one row per member of each of the five cohorts, with race group and normalized district."""
    season = Season.of(spark, data)
    return cohorts.build_cohort_members(
        season.early_voters(as_of), season.table("voters")
    )


def cohort_comparison(
    spark: SparkSession, data: Data, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count each cohort's members by race, statewide and by district. Empty if the cycle has no cohort report."""
    season = Season.of(spark, data)
    race_counts = cohorts.count_members_by_race(
        season.early_voters(as_of), season.table("voters")
    )
    return cohorts.add_cohort_labels(race_counts, season.cycle)


def cohort_shares(
    spark: SparkSession, data: Data, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each race group's share of a cohort, excluding members with no matching voter record."""
    return cohorts.race_shares(cohort_comparison(spark, data, as_of))


def cohort_document(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    settings: ReportSettings = SETTINGS,
) -> DataFrame:
    """Publish `race`: the cohort comparison as one document, nested by cycle and district."""
    document = build_cohort_document(Season.of(spark, data), as_of, settings)
    return write_report(
        document, resolve_output_dir(spark, out_dir, "reports"), "race", SAME_DAY_FIELDS
    )


def build_cohort_document(
    season: Season, as_of: date, settings: ReportSettings, best: DataFrame | None = None
) -> DataFrame:
    """Build the cohort document. Pass `best` to reuse the election's precomputed best ballots."""
    if not season.cycle.has_cohort_report:
        raise MissingSettingsError(
            f"Election {season.election!r} has no baseline to be compared with."
        )
    race_counts = cohorts.count_members_by_race(
        season.early_voters(as_of, best=best), season.table("voters")
    )
    return nest_cohorts(
        cohorts.add_cohort_labels(race_counts, season.cycle),
        season.cycle,
        as_of,
        settings,
    )
