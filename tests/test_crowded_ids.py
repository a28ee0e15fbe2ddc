"""Data skew tests: one ID dominates the voter file, triggering salted joins that must not change job results."""

import pytest

from earlytally import Season
from earlytally.plans.statements import load_statement
from tests.made_up import generate_dirty_tables
from tests.support import write_tables

SKEWED_ID = 7


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    tables = generate_dirty_tables(seed=2)
    tables["voters"] += [row for row in tables["voters"] if row[0] == SKEWED_ID] * 400
    tables["voter_updates"] += [
        row for row in tables["voter_updates"] if row[3] == SKEWED_ID
    ] * 1000
    tables["baseline_turnout"] += [(None, "1", "True"), (8, "2", "True")] * 40_000
    return write_tables(tmp_path_factory.mktemp("crowded"), **tables)


def test_detects_skewed_voter_id(spark, crowded):
    assert Season(spark, crowded).crowded_voter_ids == [SKEWED_ID]
