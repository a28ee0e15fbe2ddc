"""Cross-source consistency audits for localities, counties, precincts and districts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earlytally.functions.voters import clean_district
from earlytally.operators.counting import union_tables
from earlytally.operators.joins import join_null_safe
from earlytally.operators.similarity import fuzzy_match_names
from earlytally.plans.season import Data, Season
from earlytally.workspace import materialize

PRECINCT_KEYS = ("locality_name", "precinct_name")
_TABLES_WITH_DISTRICTS = ("ballots", "voters", "prior_ballots", "baseline_turnout")


def unmapped_localities(
    spark: SparkSession, data: Data, max_distance: int = 2
) -> DataFrame:
    """Return ledger localities missing from the map, each with the closest mapped name within `max_distance` edits."""
    season = Season.of(spark, data)
    locality_map = season.table("locality_map")
    ballots_with_locality = season.table("ballots").filter("locality_name IS NOT NULL")
    locality_counts = ballots_with_locality.groupBy("locality_name").agg(
        F.count("*").alias("ledger_rows")
    )
    unmapped = materialize(
        locality_counts.join(locality_map, "locality_name", "left_anti")
    )
    return unmapped.join(
        fuzzy_match_names(unmapped, locality_map, "locality_name", max_distance),
        "locality_name",
        "left",
    )


def district_code_audit(spark: SparkSession, data: Data) -> DataFrame:
    """Count rows per source and raw district code, alongside the normalized district used by the cohort report."""
    season = Season.of(spark, data)
    codes = union_tables(
        season.table(name).selectExpr(f"'{name}' AS source", "district_code")
        for name in _TABLES_WITH_DISTRICTS
    )
    code_counts = codes.groupBy("source", "district_code").agg(
        F.count("*").alias("row_count")
    )
    return code_counts.select(
        "source", "district_code", clean_district().alias("district"), "row_count"
    )


def stray_district_records(spark: SparkSession, data: Data) -> DataFrame:
    """Return best ballots outside their precinct's majority district. Each precinct belongs to a single district."""
    best = Season.of(spark, data).best_ballots(*PRECINCT_KEYS, "district_code")
    mismatched_ballots = join_null_safe(
        best, find_mismatched_district_codes(best), [*PRECINCT_KEYS, "district_code"]
    )
    return mismatched_ballots.select(
        "voter_id", *PRECINCT_KEYS, "district_code", "home_district", "home_ballots"
    )


def find_mismatched_district_codes(best: DataFrame) -> DataFrame:
    """Return each precinct's district codes that differ from `home_district`, the majority district of its ballots."""
    # These windows run over a few pre-aggregated codes per precinct rather than individual ballots.
    precinct_window = Window.partitionBy(*PRECINCT_KEYS)
    district_window = precinct_window.orderBy("district").rangeBetween(
        Window.currentRow, Window.currentRow
    )
    parseable_count = F.sum(F.when(F.isnotnull("district"), F.col("count")))
    majority_district = F.when(
        F.expr("2 * in_district > in_precinct"), F.struct("district", "in_district")
    )
    return (
        best.filter("locality_name != '' AND precinct_name != ''")
        .groupBy(*PRECINCT_KEYS, "district_code")
        .count()
        .withColumn("district", clean_district())
        .withColumns(
            {
                "in_district": parseable_count.over(district_window),
                "in_precinct": parseable_count.over(precinct_window),
            }
        )
        .withColumn("home", F.max(majority_district).over(precinct_window))
        .filter("home IS NOT NULL AND district IS DISTINCT FROM home.district")
        .selectExpr(
            *PRECINCT_KEYS,
            "district_code",
            "home.district AS home_district",
            "home.in_district AS home_ballots",
        )
    )


def precinct_name_crosswalk(spark: SparkSession, data: Data) -> DataFrame:
    """Map each ledger precinct name to the most frequent voter-file precinct among its matched voters."""
    season = Season.of(spark, data, "voters")
    voter_locations = season.profiles("county_name", "precinct_name").toDF(
        "voter_id", "file_county", "file_precinct"
    )
    return crosswalk(
        season.best_ballots(*PRECINCT_KEYS).join(voter_locations, "voter_id")
    )


def crosswalk(ballots: DataFrame) -> DataFrame:
    """Build the precinct crosswalk from best ballots enriched with the voter's `file_county` and `file_precinct`."""
    ledger_keys = ["locality_name", "ledger_precinct"]
    voter_file_keys = ["county_name", "file_precinct"]
    pairs = (
        ballots.select(*PRECINCT_KEYS, "file_county", "file_precinct")
        .toDF(*ledger_keys, *voter_file_keys)
        .dropna()
    )
    pair_counts = pairs.groupBy(*ledger_keys, *voter_file_keys).agg(
        F.count("*").alias("agreeing")
    )
    most_frequent_match = F.min(
        F.struct(-F.col("agreeing"), *voter_file_keys, "agreeing")
    )
    return (
        pair_counts.groupBy(*ledger_keys)
        .agg(most_frequent_match.alias("top"), F.sum("agreeing").alias("matched"))
        .select(
            *ledger_keys,
            "top.county_name",
            "top.file_precinct",
            "matched",
            "top.agreeing",
        )
        .withColumn("confidence", F.expr("agreeing / matched"))
    )


def county_mismatch_flows(spark: SparkSession, data: Data) -> DataFrame:
    """Count ballots attributed to the voter's county but handled by another county's office.

    Offices mapped to multiple counties are excluded because their county is ambiguous.
    """
    season = Season.of(spark, data, "voters", "locality_map")
    locality_counties = (
        season.table("locality_map")
        .groupBy("locality_name")
        .agg(
            F.min("county_name").alias("ledger_county"),
            F.max("county_name").alias("last_county"),
        )
        .filter("ledger_county = last_county")
    )
    return (
        season.best_ballots("locality_name")
        .join(
            season.profiles("county_name").withColumnRenamed(
                "county_name", "file_county"
            ),
            "voter_id",
        )
        .join(locality_counties, "locality_name")
        .filter("file_county != ledger_county")
        .groupBy("file_county", "ledger_county")
        .agg(F.count("*").alias("ballots"), F.count_if("returned").alias("returned"))
    )
