"""Racial composition of the current cycle's early voters, compared with three past cycles and registered voters.

The cohorts are 'NOW' (returned a ballot this cycle), 'BASE' (voted early in the most comparable past cycle), 'EXTRA'
(voted early in a past cycle with no district data), 'SAME' (returned a ballot last cycle by the same number of days
before the election) and 'REG' (all voter file records). Race always comes from the current voter file.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlytally.config import CODES, RACES, UNMATCHED, Codes, Cycle
from earlytally.functions.ballots import voted_early
from earlytally.functions.dates import receipt_date
from earlytally.functions.text import map_labels
from earlytally.functions.voters import clean_district, race_group
from earlytally.operators.counting import (
    conditional_counts,
    build_key_spine,
    union_tables,
    sum_measures,
)
from earlytally.operators.joins import find_skewed_keys, salted_left_join

COHORTS = ("NOW", "BASE", "EXTRA", "SAME", "REG")
RACE_COLUMNS = (*RACES, UNMATCHED)
STATEWIDE = "statewide"

_RECORDS_BY_RACE = {race: f"race = '{race}'" for race in RACES}


@dataclass(frozen=True)
class EarlyVoters:
    """The four early-voter cohorts, as rows of `cohort`, `voter_id` and `district_code`.

    Ids are unique within a ledger cohort but can repeat without limit in a turnout list, so the two are kept separate.
    """

    from_ledgers: DataFrame
    from_lists: DataFrame

    def rows(self) -> DataFrame:
        return union_tables([self.from_ledgers, self.from_lists])

    def counted(self) -> DataFrame:
        """Return the deduplicated rows with a `copies` count, which removes skew on voter id.

        The ledger cohorts are already partitioned by voter id. Partitioning the lists the same way preserves that
        partitioning in the union, so a join on voter id does not reshuffle the ledgers.
        """
        list_counts = self.from_lists.groupBy(
            "cohort", "voter_id", "district_code"
        ).agg(F.count("*").alias("copies"))
        return union_tables(
            [
                self.from_ledgers.selectExpr("*", "1L AS copies"),
                list_counts.repartition("voter_id"),
            ]
        )


def returned_through(best: DataFrame, cutoff: date | None) -> DataFrame:
    """Filter to best ballots returned on or before `cutoff`. The result is empty if `cutoff` is None.

    The filter runs after deduplication, so a voter whose best row is past the cutoff is excluded despite earlier rows.
    """
    return best.filter(F.col("returned") & (receipt_date() <= F.lit(cutoff)))


def early_voters(
    best: DataFrame,
    prior_best: DataFrame,
    lists: Mapping[str, DataFrame],
    cutoff: date | None,
    codes: Codes = CODES,
) -> EarlyVoters:
    """Build cohorts from current returns, prior-cycle returns through `cutoff` and each turnout list's early votes."""
    returns = {
        "NOW": best.filter("returned"),
        "SAME": returned_through(prior_best, cutoff),
    }
    early_votes = {
        cohort: df.filter(voted_early(codes)) for cohort, df in lists.items()
    }
    return EarlyVoters(_union_cohorts(returns), _union_cohorts(early_votes))


def _union_cohorts(cohorts: Mapping[str, DataFrame]) -> DataFrame:
    tagged = union_tables(
        df.withColumn("cohort", F.lit(cohort)) for cohort, df in cohorts.items()
    )
    return tagged.select("cohort", "voter_id", "district_code")


def build_cohort_members(early_cohorts: EarlyVoters, voters: DataFrame) -> DataFrame:
    """Return one row per member of the five cohorts and matching voter record, with `race` and cleaned `district`."""
    records = voters.withColumn("race", race_group())
    skewed_keys = [
        find_skewed_keys(df, "voter_id") for df in (early_cohorts.from_lists, voters)
    ]
    joined = salted_left_join(
        early_cohorts.rows(),
        records.select("voter_id", "race"),
        "voter_id",
        *skewed_keys,
    )
    registered = records.selectExpr(
        "'REG' AS cohort", "voter_id", "district_code", "race"
    )
    all_members = union_tables([joined.fillna({"race": UNMATCHED}), registered])
    return all_members.select(
        "cohort", "voter_id", clean_district().alias("district"), "race"
    )


def count_records_by_race(
    voters: DataFrame, key: str, *extra_aggs: Column
) -> DataFrame:
    """Count voter records of each race per `key`, and compute any `extra_aggs`."""
    return (
        voters.withColumn("race", race_group())
        .groupBy(key)
        .agg(*conditional_counts(_RECORDS_BY_RACE), *extra_aggs)
    )


def weight_by_race(early_cohorts: EarlyVoters, records_per_id: DataFrame) -> DataFrame:
    """Add per-race weights: the number of rows `build_cohort_members` would produce for each early voter.

    An id with m turnout list rows and n voter file records counts m * n times, without materializing those pairs.
    """
    weights = {race: F.expr(f"copies * coalesce({race}, 0L)") for race in RACES}
    weights[UNMATCHED] = F.expr(f"IF({RACES[0]} IS NULL, copies, 0L)")
    return (
        early_cohorts.counted()
        .join(records_per_id, "voter_id", "left")
        .withColumns(weights)
    )


def explode_scopes(df: DataFrame) -> DataFrame:
    """Emit each row with `scope` set to 'statewide', and again with its district if the district code is valid."""
    return df.withColumn(
        "scope", F.explode(F.array(F.lit(STATEWIDE), clean_district()))
    ).filter("scope IS NOT NULL")


def count_members_by_race(early_cohorts: EarlyVoters, voters: DataFrame) -> DataFrame:
    """Count members by race for each cohort and `scope` (a district or 'statewide').

    The statewide row includes members without a valid district, and is present even for an empty cohort.
    """
    weighted = weight_by_race(early_cohorts, count_records_by_race(voters, "voter_id"))
    district_counts = union_tables(
        [
            weighted.groupBy("cohort", "district_code").agg(
                *sum_measures(RACE_COLUMNS)
            ),
            count_records_by_race(voters, "district_code").withColumn(
                "cohort", F.lit("REG")
            ),
            build_key_spine(voters.sparkSession, "cohort", COHORTS),
        ]
    )
    return (
        explode_scopes(district_counts)
        .groupBy("cohort", "scope")
        .agg(*sum_measures(RACE_COLUMNS))
    )


def add_cohort_labels(race_counts: DataFrame, cycle: Cycle) -> DataFrame:
    """Add each cohort's configured `cycle_key` and `label`. The result is empty if the cycle has no cohort report."""
    keys = (
        cycle.current_key,
        cycle.baseline_key,
        cycle.extra_key,
        cycle.sameday_key,
        "REG",
    )
    labels = (
        cycle.label,
        cycle.baseline_label,
        cycle.extra_label,
        cycle.sameday_label,
        "Registered",
    )
    return race_counts.filter(F.lit(cycle.has_cohort_report)).select(
        "cohort",
        map_labels("cohort", dict(zip(COHORTS, keys))).alias("cycle_key"),
        map_labels("cohort", dict(zip(COHORTS, labels))).alias("label"),
        "scope",
        *RACE_COLUMNS,
    )


def race_shares(race_counts: DataFrame) -> DataFrame:
    """Return one row per cohort, scope and race, with its share of the members whose race is known."""
    with_total = race_counts.withColumn("matched", F.expr(" + ".join(RACES)))
    unpivoted = with_total.unpivot(
        ["cohort", "scope", "matched"], list(RACES), "race", "members"
    )
    return unpivoted.selectExpr(
        "cohort",
        "scope",
        "race",
        "members",
        "matched",
        "try_divide(members, matched) AS share",
    )
