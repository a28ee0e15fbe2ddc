"""Returned and outstanding ballots by party lean and voting method, aggregated from precinct to state level."""

from pyspark.sql import DataFrame, SparkSession

from earlytally.config import SETTINGS, ReportSettings
from earlytally.operators import geography
from earlytally.operators.best_ballot import VOTER_ELECTION_KEYS, best_ballots
from earlytally.operators.documents import nest_districts
from earlytally.operators.elections import activity_by_election
from earlytally.plans.season import Data, Season
from earlytally.sinks.outputs import write_report
from earlytally.workspace import materialize, resolve_output_dir

_LEVEL_KEYS = {
    "state": (),
    "district": ("CD",),
    "county": ("CountyName",),
    "district_county": ("CD", "CountyName"),
    "precinct": ("CountyName", "PrecinctName"),
}


def precinct_turnout(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Publish `precincts`: one row per county, precinct and raw district code, including unknown locations."""
    report = Season.of(spark, data).precincts().orderBy(*geography.PRECINCT_KEYS)
    return write_report(
        report, resolve_output_dir(spark, out_dir, "reports"), "precincts"
    )


def county_turnout(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Publish `counties`: one row per county, with no minimum ballot count."""
    report = geography.by_county(Season.of(spark, data).ballot_counts()).orderBy(
        "CountyName"
    )
    return write_report(
        report, resolve_output_dir(spark, out_dir, "reports"), "counties"
    )


def county_turnout_folded(spark: SparkSession, data: Data) -> DataFrame:
    """Return the county table after normalizing case and surrounding spaces in source codes and names."""
    return geography.by_county(
        Season.of(spark, data).with_folded_text().ballot_counts()
    )


def district_turnout(
    spark: SparkSession, data: Data, settings: ReportSettings = SETTINGS
) -> DataFrame:
    """Return one row per congressional district, with its number of contributing counties and a target flag."""
    return geography.aggregate_by_district(
        Season.of(spark, data).ballot_counts(), settings.targets
    )


def district_county_turnout(
    spark: SparkSession, data: Data, settings: ReportSettings = SETTINGS
) -> DataFrame:
    """Return turnout by district and county, suppressing the small cells caused by miscoded districts."""
    return geography.aggregate_by_district_county(
        Season.of(spark, data).ballot_counts(), settings.min_ballots
    )


def build_district_document(counts: DataFrame, settings: ReportSettings) -> DataFrame:
    """Build the district document from a table of ballot count measures."""
    cell_totals = materialize(geography.roll_up(counts, geography.CELL_KEYS))
    districts = geography.aggregate_by_district(cell_totals, settings.targets)
    return nest_districts(
        districts,
        cell_totals.filter(geography.is_published_cell(settings.min_ballots)),
        settings,
    )


def district_document(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    settings: ReportSettings = SETTINGS,
) -> DataFrame:
    """Publish `cds`: the district table and its county breakdown in one document, with the targets and threshold."""
    document = build_district_document(Season.of(spark, data).ballot_counts(), settings)
    return write_report(document, resolve_output_dir(spark, out_dir, "reports"), "cds")


def statewide_summary(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Publish `summary`: the statewide totals and the number of counties and precinct rows they cover."""
    report = geography.aggregate_statewide(Season.of(spark, data).precincts())
    return write_report(
        report, resolve_output_dir(spark, out_dir, "reports"), "summary"
    )


def geography_totals(spark: SparkSession, data: Data) -> DataFrame:
    """Return all geographic levels in one internal table. No rows are suppressed, so each level sums to the state total."""
    return geography.aggregate_by_level(Season.of(spark, data).precincts(), _LEVEL_KEYS)


def all_elections_summary(spark: SparkSession, data: Data) -> DataFrame:
    """Return the statewide summary of every election in the ledger, with zeros for elections without live ballots."""
    season = Season.of(spark, data)
    ledger = season.table("ballots").filter("election_name IS NOT NULL")
    enriched_df = season.enrich(
        best_ballots(ledger, keys=VOTER_ELECTION_KEYS, codes=season.codes)
    )
    counts = geography.ballot_counts(enriched_df, keep=["election_name"])
    precincts = geography.roll_up(counts, ["election_name", *geography.PRECINCT_KEYS])
    summaries = geography.aggregate_statewide(precincts, within=["election_name"])
    return (
        activity_by_election(ledger)
        .select("election_name")
        .join(summaries, "election_name", "left")
        .fillna(0)
    )
