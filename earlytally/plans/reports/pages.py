"""Tables for the dashboard's county pages, search box and charts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlytally.config import LEANS, SETTINGS, ReportSettings
from earlytally.functions.text import contains_text, partition_key
from earlytally.operators import geography
from earlytally.operators.counting import build_key_spine, union_tables
from earlytally.operators.ranking import number_rows
from earlytally.plans.season import Data, Season
from earlytally.session import get_shuffle_partitions
from earlytally.sinks.outputs import write_table
from earlytally.workspace import materialize, resolve_output_dir

_ROWS_PER_FILE = 1_000_000


def county_drilldown(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Write the county pages, partitioned by county. Each has a total row at position 0, then its sorted precinct rows."""
    precincts = Season.of(spark, data).precincts().filter("CountyName IS NOT NULL")
    numbered_df = number_rows(precincts, ["CountyName"], ["PrecinctName", "CD"])
    totals = geography.by_county(numbered_df).selectExpr("*", "0L AS position")
    pages = union_tables([totals, numbered_df]).selectExpr(
        "CountyName",
        "position",
        "position = 0 AS is_total",
        "PrecinctName",
        "CD",
        *geography.MEASURES,
    )
    repartitioned_df = pages.repartition(
        get_shuffle_partitions(spark),
        "CountyName",
        F.expr(f"position DIV {_ROWS_PER_FILE}"),
    )
    sorted_df = repartitioned_df.withColumn(
        "county_key", partition_key("CountyName")
    ).sortWithinPartitions("county_key", "position")
    return write_table(
        sorted_df,
        resolve_output_dir(spark, out_dir, "pages"),
        "county_pages",
        ["county_key"],
    ).drop("county_key")


def read_county_page(spark: SparkSession, out_dir: str, county: str) -> DataFrame:
    """Read one county's page from the table written by `county_drilldown`."""
    pages = spark.read.parquet(f"{out_dir}/county_pages")
    return (
        pages.filter(F.col("county_key") == partition_key(F.lit(county)))
        .drop("county_key")
        .orderBy("position")
    )


def name_search(spark: SparkSession, data: Data, text: str = "mill") -> DataFrame:
    """Return ballot counts for counties and precincts whose own name contains `text` (case-insensitive)."""
    county_matches = contains_text("CountyName", text)
    precinct_matches = contains_text("PrecinctName", text)
    counts = (
        Season.of(spark, data).ballot_counts().filter(county_matches | precinct_matches)
    )
    level_totals = geography.aggregate_by_level(
        counts, {"county": ("CountyName",), "precinct": geography.PRECINCT_KEYS}
    )
    matched_df = level_totals.filter(
        F.when(F.col("level") == "county", county_matches).otherwise(precinct_matches)
    )
    return matched_df.select(
        "level", *geography.PRECINCT_KEYS, "VotedCount", "OutCount"
    )


def dashboard_tables(
    spark: SparkSession,
    data: Data,
    text: str = "hall",
    county: str | None = None,
    settings: ReportSettings = SETTINGS,
) -> DataFrame:
    """Build the dashboard's county, district and precinct search tables, each sorted with a total row at position 0.

    Each district gets a county table. The search for `text` runs per county, or only in `county` if given. Totals sum
    only the listed rows, and empty tables still get a total row.
    """
    precincts = materialize(Season.of(spark, data).precincts())
    counties = geography.by_county(precincts)
    districts = geography.roll_up(precincts.filter("CD IS NOT NULL"), ["CD"])
    county_filter = (
        F.isnotnull("CountyName") if county is None else F.col("CountyName") == county
    )

    def label_table(name: str, df: DataFrame, scope: str = "NULL") -> DataFrame:
        return df.selectExpr(
            f"'{name}' AS table_name", f"string({scope}) AS scope", "*"
        )

    detail_dfs = [
        label_table("counties", counties),
        label_table("districts", districts),
        label_table(
            "district_counties",
            geography.aggregate_by_district_county(precincts, settings.min_ballots),
            "CD",
        ),
        label_table(
            "precinct_search",
            precincts.filter(county_filter & contains_text("PrecinctName", text)),
            "CountyName",
        ),
    ]
    key_spines = [
        build_key_spine(spark, "table_name", ["counties", "districts"]),
        label_table("district_counties", districts.select("CD"), "CD"),
        label_table(
            "precinct_search",
            counties.filter(county_filter).select("CountyName"),
            "CountyName",
        ),
    ]
    numbered_df = number_rows(
        union_tables(detail_dfs), ["table_name", "scope"], geography.PRECINCT_KEYS
    )
    totals = geography.roll_up(
        union_tables([numbered_df, *key_spines]), ["table_name", "scope"]
    ).selectExpr("*", "0L AS position")
    return union_tables([totals, numbered_df]).select(
        "table_name", "scope", "position", *geography.PRECINCT_KEYS, *geography.MEASURES
    )


def returned_vs_outstanding(spark: SparkSession, data: Data) -> DataFrame:
    """Count returned and outstanding ballots by party lean, statewide and per county."""
    level_totals = geography.aggregate_by_level(
        Season.of(spark, data).ballot_counts(), {"state": (), "county": ("CountyName",)}
    )
    stack_args = ", ".join(
        f"'{lean}', {lean}VotedCount, {lean}OutCount" for lean in LEANS
    )
    return level_totals.filter("level = 'state' OR CountyName IS NOT NULL").selectExpr(
        "level",
        "CountyName",
        f"stack({len(LEANS)}, {stack_args}) AS (lean, returned, outstanding)",
    )
