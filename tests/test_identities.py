"""Cross-report invariants that must hold for any input, regardless of row order or partitioning."""

import random
from itertools import accumulate

import pytest

from earlytally import Season
from earlytally.config import LEANS
from earlytally.operators.cohorts import RACE_COLUMNS
from earlytally.operators.geography import MEASURES
from earlytally.operators.trend import DAILY_MEASURES
from earlytally.plans.analyses.party import lean_threshold_sweep
from earlytally.plans.audits.accounting import ledger_funnel
from earlytally.plans.reports.cohorts import cohort_comparison
from earlytally.plans.reports.records import best_ballot_per_voter, voter_profiles
from earlytally.plans.reports.trend import daily_trend
from earlytally.plans.reports.turnout import (
    district_turnout,
    geography_totals,
    precinct_turnout,
    statewide_summary,
)
from tests.made_up import generate_dirty_tables
from tests.support import assert_same_rows, collect_sorted_rows, write_tables


@pytest.fixture(scope="module")
def tables():
    return generate_dirty_tables(seed=3)


@pytest.fixture(scope="module")
def season(spark, tables, tmp_path_factory):
    return Season(spark, write_tables(tmp_path_factory.mktemp("identities"), **tables))


def test_totals_reconcile_across_leans_and_geography_levels(spark, season):
    totals_df = geography_totals(spark, season)
    for row in totals_df.collect():
        assert row.VotedCount == sum(row[f"{lean}VotedCount"] for lean in LEANS)
        assert row.OutCount == sum(row[f"{lean}OutCount"] for lean in LEANS)
    assert (
        totals_df.groupBy("level").sum(*MEASURES).drop("level").distinct().count() == 1
    )


def test_daily_and_cumulative_totals_reconcile(spark, season):
    days = daily_trend(spark, season).orderBy("ReturnDate").collect()
    for day in days:
        assert day.TotalReturned == day.InPersonTotal + day.MailTotal
        for method in ("InPerson", "Mail"):
            assert day[f"{method}Total"] == sum(day[method + lean] for lean in LEANS)
    for measure in DAILY_MEASURES:
        assert [day[f"Cum{measure}"] for day in days] == list(
            accumulate(day[measure] for day in days)
        )


def test_current_cohort_matches_statewide_total_with_deduplicated_locality_map(
    spark, season
):
    sources = {
        **season.sources,
        "locality_map": season.table("locality_map").dropDuplicates(["locality_name"]),
    }
    statewide = {
        row.cohort: row
        for row in cohort_comparison(spark, sources)
        .filter("scope = 'statewide'")
        .collect()
    }
    assert (
        sum(statewide["NOW"][race] for race in RACE_COLUMNS)
        == statewide_summary(spark, sources).first().VotedCount
    )
    assert statewide["REG"].Unmatched == 0


def test_sweep_at_default_threshold_matches_district_report(spark, season):
    columns = ["CD", *(f"{lean}VotedCount" for lean in LEANS)]
    default_threshold_df = lean_threshold_sweep(spark, season).filter("threshold = 50")
    assert collect_sorted_rows(default_threshold_df, *columns) == collect_sorted_rows(
        district_turnout(spark, season), *columns
    )


def test_funnel_counts_sum_to_input_row_count(spark, season, tables):
    assert sum(
        row_count for _, row_count in collect_sorted_rows(ledger_funnel(spark, season))
    ) == len(tables["ballots"])


@pytest.mark.parametrize(
    "job", [best_ballot_per_voter, voter_profiles, precinct_turnout, cohort_comparison]
)
def test_results_are_independent_of_row_order_and_partitioning(
    spark, season, tables, tmp_path, job
):
    shuffled_tables = {
        name: random.Random(0).sample(rows, len(rows)) for name, rows in tables.items()
    }
    shuffled_season = Season(spark, write_tables(tmp_path, **shuffled_tables))
    repartitioned_sources = {
        name: shuffled_season.table(name).repartition(7) for name in tables
    }
    assert_same_rows(
        collect_sorted_rows(job(spark, repartitioned_sources)),
        collect_sorted_rows(job(spark, season)),
    )
