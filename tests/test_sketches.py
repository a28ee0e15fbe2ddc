"""Tests that sketch estimates stay within their error bounds on inputs large enough to force approximation."""

import pytest

from earlytally import Season
from earlytally.plans.sketches.estimates import (
    approx_cohort_overlap,
    approx_distinct_voters,
    approx_score_quantiles,
)
from earlytally.plans.sketches.screening import already_voted_filter
from earlytally.plans.statements import load_statement
from tests.support import data_folder, collect_sorted_rows


@pytest.fixture(params=["large", "dirty"])
def tables(request):
    return (
        data_folder("sf0.1")
        if request.param == "large"
        else request.getfixturevalue("dirty")
    )


def test_incremental_sketch_merge_is_idempotent(spark, dirty, tmp_path):
    initial_df = (
        Season(spark, dirty).table("ballots").filter("loaded_ts < '2026-10-10'")
    )
    approx_distinct_voters(spark, {"ballots": initial_df}, tmp_path)
    expected = collect_sorted_rows(approx_distinct_voters(spark, dirty))
    for _ in range(2):
        assert (
            collect_sorted_rows(approx_distinct_voters(spark, dirty, tmp_path))
            == expected
        )


def test_cohort_overlap_includes_pairs_of_empty_cohorts(spark, bare):
    assert (
        collect_sorted_rows(
            approx_cohort_overlap(spark, bare), "approx_union", "approx_shared"
        )
        == [(0, 0)] * 10
    )
