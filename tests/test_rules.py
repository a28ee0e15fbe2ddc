"""Edge case tests for the classification rules and best-ballot selection."""

from datetime import date, datetime
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from earlytally import Codes, Cycle, Season
from earlytally.errors import MissingSettingsError, NoElectionError
from earlytally.functions.dates import clamp_date
from earlytally.functions.voters import clean_district, party_lean, race_group
from earlytally.operators.best_ballot import best_ballots
from earlytally.plans.reports.records import best_ballot_per_voter, election_activity
from earlytally.plans.reports.trend import run_metadata
from earlytally.plans.reports.turnout import statewide_summary
from tests.made_up import CYCLES
from tests.support import in_order, collect_sorted_rows, write_tables


def assert_classifies(spark, schema, rule, cases):
    """Assert that the rule classifies each case correctly. Each case is a tuple of (*inputs, expected)."""
    input_df = spark.createDataFrame([case[:-1] for case in cases], schema)
    assert [row[0] for row in input_df.select(rule).collect()] == [
        case[-1] for case in cases
    ]


def test_party_lean(spark):
    cases = [
        ("sd", 0.0, "Dem"),
        ("ld", None, "Dem"),
        ("sr", 100.0, "Rep"),
        ("lr", None, "Rep"),
        ("nd", 50.0, "Dem"),
        ("U", 49.999, "Rep"),
        ("I", 999.0, "Dem"),
        ("I", -1.0, "Rep"),
        ("nd", None, "Unknown"),
        ("nd", float("nan"), "Unknown"),
        ("u", 80.0, "Unknown"),
        ("sd ", 80.0, "Unknown"),
        (None, 80.0, "Unknown"),
    ]
    assert_classifies(
        spark, "likely_party string, support_score double", party_lean(), cases
    )


def test_race_group(spark):
    cases = [
        ("White (low)", "White"),
        ("Black", "Black"),
        ("Hispanics", "Hispanic"),
        ("Asian (mid)", "API"),
    ]
    fallback_cases = [
        (name, "Other") for name in ("white", " White", "Native American", "", None)
    ]
    assert_classifies(spark, "race_name string", race_group(), cases + fallback_cases)


def test_clean_district(spark):
    valid = [
        ("2", "02"),
        ("002", "02"),
        (" 02 ", "02"),
        ("+11", "11"),
        ("99", "99"),
        ("0" * 40 + "7", "07"),
    ]
    invalid = [
        (code, None)
        for code in (
            "00",
            "100",
            "102",
            "-1",
            "7.0",
            "1e1",
            "2\n",
            "\t2",
            "٣",
            "n/a",
            "",
            None,
        )
    ]
    assert_classifies(spark, "district_code string", clean_district(), valid + invalid)


def test_clamp_date_preserves_nulls(spark):
    start = date(2026, 9, 18)
    cases = [
        (date(2025, 1, 1), start),
        (start, start),
        (date(2027, 1, 1), date(2027, 1, 1)),
        (None, None),
    ]
    assert_classifies(spark, "day date", clamp_date(F.col("day"), start), cases)


@pytest.mark.parametrize(
    ("as_of", "days_out", "cutoff"),
    [
        (date(2026, 10, 20), 15, date(2025, 10, 20)),
        (date(2026, 11, 24), -20, date(2025, 11, 24)),
    ],
)
def test_same_day_cutoff(as_of, days_out, cutoff):
    cycle = Cycle(
        "fall",
        date(2026, 11, 3),
        date(2026, 9, 18),
        prior_election_day=date(2025, 11, 4),
    )
    assert (cycle.days_out(as_of), cycle.same_day_cutoff(as_of)) == (days_out, cutoff)


def test_best_ballot_does_not_depend_on_row_order(spark):
    # 2:30 falls in the daylight saving gap of the session time zone, but must still sort before 3:15.
    later = datetime(2026, 3, 8, 3, 15)
    earlier = datetime(2026, 3, 8, 2, 30)
    expected = ("Marked", later, "False", "02")
    lower_ranked = [
        ("Marked", earlier, "False", "01"),
        ("Marked", later, "False", None),
        ("Marked", later, None, "01"),
    ]
    rows = [
        (f"voter {i}", *row)
        for i, ordering in enumerate(permutations([expected, *lower_ranked]))
        for row in ordering
    ]
    schema = "voter_id string, ballot_status string, receipt_ts timestamp_ntz, ongoing string, district_code string"
    best_df = best_ballots(
        spark.createDataFrame(rows, schema).repartition(5), ["ongoing", "district_code"]
    )
    assert (
        collect_sorted_rows(
            best_df, "ballot_status", "receipt_ts", "ongoing", "district_code"
        )
        == [expected] * 24
    )


@pytest.mark.parametrize(
    ("receipts", "active"),
    [
        ({"b": "2026-01-02", "a": "2026-01-01", None: "2030-01-01"}, "b"),
        ({"b": "2026-01-01", "a": "2026-01-01", "Z": "2026-01-01"}, "Z"),
        ({"a": None, "b": "1999-01-01"}, "b"),
        ({"b": None, "a": None}, "a"),
    ],
)
def test_active_election(spark, tmp_path, receipts, active):
    data_dir = write_tables(
        tmp_path, ballots=[(1, name, "Deleted", day) for name, day in receipts.items()]
    )
    assert Season(spark, data_dir).election == active


def test_ledger_without_election_has_no_ballots_or_cycle(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, ballots=[(1, None, "Marked", "2026-10-01")], election_cycles=CYCLES
    )
    assert best_ballot_per_voter(spark, data_dir).isEmpty()
    for job in (election_activity, run_metadata):
        with pytest.raises(NoElectionError):
            job(spark, data_dir)


def test_missing_settings_error_includes_election_name(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        ballots=[(1, "Mayor's Runoff", "Marked", "2026-10-01")],
        election_cycles=CYCLES,
    )
    with pytest.raises(MissingSettingsError, match="Mayor's Runoff"):
        run_metadata(spark, data_dir)


def test_custom_codes_change_counts(spark, worked):
    codes = Codes(
        score_threshold=60,
        dem_parties=("sd", "ld", "xx"),
        void_statuses=("On Machine", "it's \\ void"),
    )
    season = Season(spark, worked, codes=codes)
    assert collect_sorted_rows(
        statewide_summary(spark, season),
        "DemVotedCount",
        "RepVotedCount",
        "InPersonCount",
    ) == [(2, 1, 0)]


def test_fold_text_matches_election_name_case_insensitively(spark, worked):
    season = Season(spark, worked, election=" Spring", fold_text=True)
    assert in_order(season.best_ballots().select("voter_id").collect()) == [(13,)]
    assert season.cycle.election_day == date(2026, 4, 21)
