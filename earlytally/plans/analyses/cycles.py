"""Comparisons with earlier election cycles: pace, representation, voter retention and method switching."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earlytally.config import DEFAULT_AS_OF
from earlytally.errors import MissingSettingsError
from earlytally.functions.ballots import is_outstanding, voted_early
from earlytally.functions.dates import receipt_date
from earlytally.functions.voters import (
    clean_district,
    has_valid_voter_id,
    lean_or_unknown,
)
from earlytally.operators import cohorts
from earlytally.operators.best_ballot import best_ballot_among
from earlytally.operators.counting import (
    conditional_counts,
    fill_gaps,
    build_key_spine,
    union_tables,
    sum_measures,
)
from earlytally.operators.grouping import repartition_and_aggregate
from earlytally.operators.profiles import record_rank
from earlytally.plans.season import Data, Season


def race_representation_gap(
    spark: SparkSession, data: Data, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare each race's early-vote share with its registration, baseline-cycle and prior-cycle same-day shares."""
    season = Season.of(spark, data)
    race_counts = cohorts.count_members_by_race(
        season.early_voters(as_of, lists=["BASE"]), season.table("voters")
    )

    def cohort_value(cohort: str, measure: str = "share") -> Column:
        return F.expr(f"max({measure}) FILTER (WHERE cohort = '{cohort}')")

    return (
        cohorts.race_shares(cohorts.add_cohort_labels(race_counts, season.cycle))
        .groupBy("scope", "race")
        .agg(
            cohort_value("NOW").alias("share"),
            F.try_divide(cohort_value("NOW"), cohort_value("REG")).alias(
                "vs_registered"
            ),
            F.try_divide(cohort_value("NOW"), cohort_value("BASE")).alias(
                "vs_baseline"
            ),
            F.try_divide(cohort_value("NOW"), cohort_value("SAME")).alias("vs_sameday"),
            F.try_divide(
                cohort_value("NOW", "members"), cohort_value("REG", "members")
            ).alias("turnout_rate"),
            cohort_value("NOW", "members").alias("members"),
        )
        .filter("members IS NOT NULL")
        .drop("members")
    )


def cohorts_on_current_districts(
    spark: SparkSession, data: Data, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count each early-voter cohort by current district of registration, including how many members have moved."""
    season = Season.of(spark, data)
    latest_record = F.min(record_rank(["district"])).alias("newest")
    voter_records = cohorts.count_records_by_race(
        season.table("voters"), "voter_id", latest_record
    )
    voters = voter_records.withColumn(
        "current_district", clean_district("newest.district_code")
    ).drop("newest")
    moved_count = F.when(
        clean_district() != F.col("current_district"),
        F.expr(" + ".join(cohorts.RACE_COLUMNS)),
    )
    members = cohorts.weight_by_race(season.early_voters(as_of), voters).withColumn(
        "moved", moved_count
    )
    return members.groupBy("cohort", "current_district").agg(
        *sum_measures([*cohorts.RACE_COLUMNS, "moved"])
    )


def pace_vs_prior_cycle(spark: SparkSession, data: Data) -> DataFrame:
    """Compare cumulative returns with the prior cycle on each early-voting day, aligned by days until the election."""
    season = Season.of(spark, data, "prior_ballots", "election_cycles")
    cycle = season.cycle
    if cycle.prior_election_day is None:
        raise MissingSettingsError(
            f"Election {cycle.election_name!r} has no prior_election_day."
        )
    max_days_out = (cycle.election_day - cycle.cycle_start).days

    def count_daily_returns(
        ballots: DataFrame, election_day: date, measure: str
    ) -> DataFrame:
        # Ballots received after the election are not counted, but their districts still get a series.
        lead_days = F.datediff(F.lit(election_day), receipt_date())
        days_out = F.greatest(F.lit(0), F.least(lead_days, F.lit(max_days_out))).alias(
            "days_out"
        )
        return (
            ballots.filter("returned")
            .groupBy("district_code", days_out)
            .agg(F.count_if(lead_days >= 0).alias(measure))
        )

    current = count_daily_returns(
        season.best_ballots("district_code"), cycle.election_day, "current_returned"
    )
    prior = count_daily_returns(
        season.prior_best_ballots("district_code"),
        cycle.prior_election_day,
        "prior_returned",
    )
    measures = ["current_returned", "prior_returned"]
    scoped = cohorts.explode_scopes(
        union_tables([current, prior, build_key_spine(spark, "days_out", [0])])
    )
    daily_counts = scoped.groupBy("scope", "days_out").agg(*sum_measures(measures))
    cumulative_window = Window.partitionBy("scope").orderBy(F.desc("days_out"))
    return (
        fill_gaps(daily_counts, ["scope"], "days_out", 0, max_days_out)
        .withColumns({name: F.sum(name).over(cumulative_window) for name in measures})
        .withColumn("pace", F.try_divide(*measures))
    )


def early_vote_history(spark: SparkSession, data: Data) -> DataFrame:
    """Count voters by early-voting pattern across four cycles to identify habitual, new and lapsed early voters."""
    season = Season.of(
        spark, data, "voters", "prior_ballots", "baseline_turnout", "extra_turnout"
    )
    is_early = voted_early(season.codes)
    # Union all five tables so that a single shuffle on voter_id replaces a chain of outer joins.
    records = union_tables(
        [
            _union_ledgers(season),
            season.table("baseline_turnout").select(
                "voter_id", is_early.alias("baseline")
            ),
            season.table("extra_turnout").select("voter_id", is_early.alias("extra")),
            season.table("voters").selectExpr("voter_id", "true AS registered"),
        ]
    )
    flag_aggs = [
        F.max(name).alias(name) for name in ("baseline", "extra", "registered")
    ]
    voters = repartition_and_aggregate(
        records.filter(has_valid_voter_id()),
        "voter_id",
        *_vote_methods_by_cycle(season),
        *flag_aggs,
    )
    patterns = voters.selectExpr(
        "CASE baseline WHEN true THEN 'early' WHEN false THEN 'other' ELSE 'none' END AS baseline",
        "CASE extra WHEN true THEN 'early' WHEN false THEN 'other' ELSE 'none' END AS extra",
        "prior_method != 'None' AS prior_early",
        "current_method != 'None' AS current_early",
        "registered IS NOT NULL AS registered",
    )
    known_voters = patterns.filter(
        "registered OR prior_early OR current_early OR baseline != 'none' OR extra != 'none'"
    )
    return known_voters.groupBy(*patterns.columns).agg(F.count("*").alias("people"))


def method_switching(spark: SparkSession, data: Data) -> DataFrame:
    """Count early voters' transitions between mail and in-person voting since the prior cycle, by party lean."""
    season = Season.of(spark, data, "voters", "prior_ballots")
    return (
        repartition_and_aggregate(
            _union_ledgers(season).filter(has_valid_voter_id()),
            "voter_id",
            *_vote_methods_by_cycle(season),
        )
        .filter("prior_method != 'None' OR current_method != 'None'")
        .join(season.profiles("lean"), "voter_id", "left")
        .groupBy(lean_or_unknown().alias("lean"), "prior_method", "current_method")
        .agg(F.count("*").alias("people"))
        .withColumn(
            "share",
            F.col("people")
            / F.sum("people").over(Window.partitionBy("lean", "prior_method")),
        )
    )


def lapsed_early_voters(
    spark: SparkSession, data: Data, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count registered voters who voted by this point in the prior cycle, this cycle or both, by precinct and lean."""
    season = Season.of(spark, data, "voters", "prior_ballots", "election_cycles")
    prior_returns = cohorts.returned_through(
        season.prior_best_ballots(), season.cycle.same_day_cutoff(as_of)
    )
    current_ballots = season.best_ballots("ongoing").select(
        "voter_id",
        (F.col("returned") & (receipt_date() < as_of)).alias("voted_now"),
        is_outstanding(season.codes).alias("outstanding"),
    )
    conditions = {
        "kept": "voted_then AND voted_now",
        "lapsed": "NOT voted_now",
        "gained": "NOT voted_then",
        "lapsed_outstanding": "NOT voted_now AND outstanding",
    }
    return (
        season.profiles("county_name", "precinct_name", "lean")
        .join(
            prior_returns.selectExpr("voter_id", "true AS voted_then"),
            "voter_id",
            "left",
        )
        .join(current_ballots, "voter_id", "left")
        .fillna(False, ["voted_then", "voted_now"])
        .filter("voted_then OR voted_now")
        .groupBy("county_name", "precinct_name", "lean")
        .agg(*conditional_counts(conditions))
    )


def _union_ledgers(season: Season) -> DataFrame:
    columns = ["voter_id", "ballot_status", "receipt_ts"]
    current = season.ledger().selectExpr(*columns, "true AS is_current")
    return union_tables(
        [
            current,
            season.table("prior_ballots").selectExpr(*columns, "false AS is_current"),
        ]
    )


def _vote_methods_by_cycle(season: Season) -> list[Column]:
    """Build per-voter aggregates over `_union_ledgers` giving the ballot return method in each cycle, or 'None'."""
    methods = []
    for name, in_cycle in {
        "prior_method": ~F.col("is_current"),
        "current_method": F.col("is_current"),
    }.items():
        best_ballot = best_ballot_among(in_cycle, codes=season.codes)
        methods.append(
            F.when(best_ballot["returned"], best_ballot["method"])
            .otherwise("None")
            .alias(name)
        )
    return methods
