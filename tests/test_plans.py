"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest

from earlytally import Season
from earlytally.plans.analyses.cycles import early_vote_history, lapsed_early_voters
from earlytally.plans.analyses.participation import top_outstanding_precincts
from earlytally.plans.analyses.party import lean_at_receipt
from earlytally.sources.readers import CatalogSource, folder_sources
from tests.support import spark_settings


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan with automatic broadcast joins disabled."""

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "9999",
    }
    with spark_settings(spark, settings):
        yield explain


def count_voter_id_shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning\(voter_id#\d+L, \d+\)", plan))


def test_ledger_scan_uses_predicate_pushdown_and_column_pruning(spark, sample, plan_of):
    plan = plan_of(Season(spark, sample).best_ballots())
    assert (
        "EqualTo(election_name,2026 Fall General)" in plan
        and "Not(In(ballot_status" in plan
    )
    assert (
        "struct<voter_id:bigint,election_name:string,ballot_status:string,receipt_ts:timestamp_ntz>"
        in plan
    )


def test_ledger_is_partially_aggregated_before_shuffle(spark, sample, plan_of):
    plan = plan_of(Season(spark, sample).best_ballots("precinct_name"))
    assert plan.index("Exchange") < plan.index("partial_min")


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (lambda spark, data: Season(spark, data).precincts(), 2),
        (lambda spark, data: Season(spark, data).electorate("race"), 2),
        (early_vote_history, 1),
        (lapsed_early_voters, 3),
        (lean_at_receipt, 3),
    ],
)
def test_each_table_is_shuffled_once_by_voter_id(spark, sample, plan_of, job, tables):
    plan = plan_of(job(spark, sample))
    assert count_voter_id_shuffles(plan) == tables
    assert not re.search("Python|Cartesian|Broadcast|SinglePartition", plan)


def test_voter_file_bucketed_by_id_is_not_shuffled(spark, sample, plan_of):
    Season(spark, sample).table("voters").write.bucketBy(8, "voter_id").saveAsTable(
        "bucketed_voters"
    )
    season = Season(
        spark, {**folder_sources(sample), "voters": CatalogSource("bucketed_voters")}
    )
    assert count_voter_id_shuffles(plan_of(season.precincts())) == 1
    assert count_voter_id_shuffles(plan_of(season.electorate("lean"))) == 1


def test_top_precincts_applies_window_group_limit_before_shuffle(
    spark, sample, plan_of
):
    assert re.search(
        r"WindowGroupLimit .* 20, Partial",
        plan_of(top_outstanding_precincts(spark, sample)),
    )
