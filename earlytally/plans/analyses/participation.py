"""Early turnout relative to registration, and breakdowns of outstanding and problem ballots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earlytally.config import SETTINGS, ReportSettings
from earlytally.functions.ballots import has_status, is_live
from earlytally.functions.voters import has_valid_score, has_valid_voter_id
from earlytally.operators.best_ballot import best_ballot_among
from earlytally.operators.cohorts import explode_scopes
from earlytally.operators.counting import conditional_counts, union_tables, sum_measures
from earlytally.operators.joins import join_null_safe
from earlytally.operators.ranking import number_rows
from earlytally.plans.season import Data, Season
from earlytally.workspace import materialize


def precinct_turnout_rates(spark: SparkSession, data: Data) -> DataFrame:
    """Rank precincts within each county by returned ballots as a share of voter records; ties share a rank."""
    season = Season.of(spark, data)
    precinct_keys = ["county_name", "precinct_name"]
    records = season.table("voters").selectExpr(*precinct_keys, "1 AS registered")
    ballots = season.enriched_ballots().selectExpr(
        *precinct_keys, "CAST(returned AS INT) AS voted"
    )
    totals = (
        union_tables([records, ballots])
        .groupBy(*precinct_keys)
        .agg(*sum_measures(["registered", "voted"]))
    )
    rates = totals.withColumn("rate", F.try_divide("voted", "registered"))
    numbered = number_rows(
        rates, ["county_name"], [F.desc_nulls_last("rate"), "precinct_name"]
    )
    rank_keys = ["county_name", "rate"]
    ranks = (
        numbered.filter("rate IS NOT NULL")
        .groupBy(*rank_keys)
        .agg(F.min("position").alias("county_rank"))
    )
    return join_null_safe(numbered, ranks, rank_keys, "left").select(
        *rates.columns, "county_rank"
    )


def turnout_cube(spark: SparkSession, data: Data) -> DataFrame:
    """Compute early turnout of registered voters by county, district, lean and race, with all subtotals.

    `totaled` is the grouping ID: one bit per dimension, in that order, set when the row aggregates over it. The cube is
    built from pre-aggregated counts to avoid expanding each voter row into sixteen grouping sets.
    """
    dimensions = ["county_name", "district", "lean", "race"]
    electorate = Season.of(spark, data).electorate(*dimensions)
    counts = electorate.groupBy(*dimensions).agg(
        F.count("*").alias("registered"), F.count_if("voted").alias("voted")
    )
    cube = counts.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("totaled"),
        *sum_measures(["registered", "voted"])
    )
    return cube.selectExpr(
        "totaled", *dimensions, "registered", "voted", "voted / registered AS rate"
    )


def county_score_deciles(spark: SparkSession, data: Data) -> DataFrame:
    """Compute early turnout for exact deciles of each county's scored voters, in ascending support score order."""
    electorate = Season.of(spark, data).electorate("county_name", "support_score")
    scored_voters = electorate.filter(
        F.isnotnull("county_name") & has_valid_score()
    ).drop("method")
    return (
        number_rows(scored_voters, ["county_name"], ["support_score", "voter_id"])
        .groupBy(
            "county_name",
            F.expr("CAST(10 * (position - 1) DIV group_size + 1 AS INT) AS decile"),
        )
        .agg(
            F.count("*").alias("registered"),
            F.min("support_score").alias("min_score"),
            F.max("support_score").alias("max_score"),
            F.count_if("voted").alias("voted"),
        )
        .withColumn("rate", F.expr("voted / registered"))
    )


def top_outstanding_precincts(
    spark: SparkSession, data: Data, top: int = 20, settings: ReportSettings = SETTINGS
) -> DataFrame:
    """Return each target district's top precincts by outstanding ballots, with their cumulative share of its total."""
    measures = ["OutCount", "DemOutCount", "RepOutCount", "UnknownOutCount"]
    targeted = (
        Season.of(spark, data)
        .precincts()
        .filter(F.col("CD").isin(*settings.targets) & (F.col("OutCount") > 0))
    )
    outstanding = materialize(
        targeted.select("CD", "CountyName", "PrecinctName", *measures)
    )
    rank_window = Window.partitionBy("CD").orderBy(
        F.desc("OutCount"), "CountyName", "PrecinctName"
    )
    # Spark applies this limit in every task before the shuffle, so no single task sorts all of a large district.
    top_precincts = (
        outstanding.dropna()
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top)
    )
    return (
        top_precincts.withColumn("covered", F.sum("OutCount").over(rank_window))
        .join(
            outstanding.groupBy("CD").agg(F.sum("OutCount").alias("in_district")), "CD"
        )
        .selectExpr(
            "CD",
            "position",
            "CountyName",
            "PrecinctName",
            *measures,
            "covered / in_district AS cumulative_share"
        )
    )


def ballot_problem_rates(spark: SparkSession, data: Data) -> DataFrame:
    """Compute ballot problem rates by race, and the share of affected voters who still had a ballot counted.

    The reports use only each voter's best row, which can mask earlier problems, so this checks all of a registered
    voter's rows. Each voter counts once statewide and once in their district of registration.
    """
    season = Season.of(spark, data, "voters")
    voters = (
        season.ledger()
        .filter(has_valid_voter_id() & is_live(season.codes))
        .groupBy("voter_id")
        .agg(
            F.bool_or(has_status(season.codes.problem_statuses)).alias("had_problem"),
            best_ballot_among(codes=season.codes)["returned"].alias("returned"),
        )
        .join(season.profiles("district_code", "race"), "voter_id")
    )
    measures = {
        "voters": "true",
        "with_problem": "had_problem",
        "resolved": "had_problem AND returned",
    }
    return (
        explode_scopes(
            voters.groupBy("district_code", "race").agg(*conditional_counts(measures))
        )
        .groupBy("scope", "race")
        .agg(*sum_measures(measures))
        .withColumn("problem_rate", F.expr("with_problem / voters"))
        .withColumn("resolved_share", F.try_divide("resolved", "with_problem"))
    )
