"""Apply audit corrections in a separate table, leaving the sources and public reports unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlytally.functions.voters import clean_district
from earlytally.operators.best_ballot import DETAIL_COLUMNS, ballot_rank
from earlytally.operators.joins import join_null_safe
from earlytally.plans.audits.people import build_identity_clusters
from earlytally.plans.audits.places import (
    PRECINCT_KEYS,
    crosswalk,
    find_mismatched_district_codes,
    unmapped_localities,
)
from earlytally.plans.season import Data, Season
from earlytally.plans.together import run_concurrently
from earlytally.sinks.outputs import write_table
from earlytally.workspace import resolve_output_dir, materialize_as_table

# Resolve a ballot's county and precinct as a pair, from the first available source in priority order.
_LOCATION_SQL = """
    CASE
        WHEN file_county IS NOT NULL AND file_precinct IS NOT NULL THEN array(file_county, file_precinct, 'voter_file')
        WHEN usual_county IS NOT NULL THEN array(usual_county, usual_precinct, 'crosswalk')
        WHEN office_county IS NOT NULL THEN array(office_county, precinct_name, 'locality')
        ELSE array(NULL, precinct_name, 'none')
    END
"""


def ledger_repair(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Write `repaired_ballots`: one ballot per person, with locations resolved and mismatched districts corrected.

    People with multiple voter ids are deduplicated to their best ballot. All audits use the unrepaired best ballots,
    which are computed and joined to the voter file only once.
    """
    season = Season.of(spark, data, "voters", "locality_map")
    voter_locations = season.profiles("county_name", "precinct_name").toDF(
        "voter_id", "file_county", "file_precinct"
    )
    best = materialize_as_table(
        season.best_ballots(*DETAIL_COLUMNS).join(voter_locations, "voter_id", "left")
    )
    precinct_crosswalk = crosswalk(best).select(
        "locality_name", "ledger_precinct", "county_name", "file_precinct"
    )
    resolved_duplicates, locality_counties, precinct_crosswalk, district_mismatches = (
        run_concurrently(
            spark,
            [
                lambda: _resolve_duplicate_voters(season, best),
                lambda: materialize_as_table(_map_localities_to_counties(season)),
                lambda: materialize_as_table(
                    precinct_crosswalk.toDF(
                        *PRECINCT_KEYS, "usual_county", "usual_precinct"
                    )
                ),
                lambda: materialize_as_table(find_mismatched_district_codes(best)),
            ],
        )
    )
    deduplicated = best.join(resolved_duplicates, "voter_id", "left").filter(
        "kept IS NULL OR kept"
    )
    deduplicated = deduplicated.join(locality_counties, "locality_name", "left").join(
        precinct_crosswalk, list(PRECINCT_KEYS), "left"
    )
    deduplicated = join_null_safe(
        deduplicated, district_mismatches, [*PRECINCT_KEYS, "district_code"], "left"
    ).withColumn("place", F.expr(_LOCATION_SQL))
    repaired = deduplicated.select(
        F.coalesce("cluster_id", "voter_id").alias("person_id"),
        "voter_id",
        "ballot_status",
        "receipt_ts",
        F.coalesce("merged_rows", F.lit(1)).alias("merged_rows"),
        *(
            F.col("place")[index].alias(name)
            for index, name in enumerate(
                ("county_name", "precinct_name", "place_source")
            )
        ),
        F.coalesce("home_district", clean_district()).alias("district"),
        F.isnotnull("home_district").alias("district_repaired"),
    )
    return write_table(
        repaired, resolve_output_dir(spark, out_dir, "repair"), "repaired_ballots"
    )


def _resolve_duplicate_voters(season: Season, best: DataFrame) -> DataFrame:
    """Return the cluster id, cluster ballot count and `kept` survivor flag for each clustered voter id with a ballot."""
    clusters = build_identity_clusters(season.table("voters"), best)
    clustered_ballots = materialize_as_table(
        best.join(clusters.select("voter_id", "cluster_id"), "voter_id")
    )
    survivor_id = F.min(F.struct(ballot_rank(codes=season.codes), "voter_id"))[
        "voter_id"
    ].alias("winner")
    survivors = materialize_as_table(
        clustered_ballots.groupBy("cluster_id").agg(
            survivor_id, F.count("*").alias("merged_rows")
        )
    )
    return clustered_ballots.join(survivors, "cluster_id").selectExpr(
        "voter_id", "cluster_id", "merged_rows", "voter_id = winner AS kept"
    )


def _map_localities_to_counties(season: Season) -> DataFrame:
    """Map each locality to its first county in sort order, falling back to a fuzzy match for unmapped names."""
    mapped = (
        season.table("locality_map")
        .groupBy("locality_name")
        .agg(F.min("county_name").alias("office_county"))
    )
    fuzzy_matched = unmapped_localities(season.spark, season).join(
        mapped.toDF("suggestion", "office_county"), "suggestion"
    )
    return mapped.union(fuzzy_matched.select(mapped.columns))
