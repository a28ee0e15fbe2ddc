"""Test audit and analysis jobs against results calculated by hand from their rules, independently of their SQL.

Each case holds a filter condition, the columns to compare (all if empty) and the expected rows. All data is synthetic.
"""

from datetime import date
from hashlib import sha256

import pytest

from earlytally.cli import JOBS
from tests.made_up import CYCLES
from tests.support import assert_same_rows, collect_sorted_rows, write_tables


def day(month: int, day_of_month: int) -> date:
    return date(2026, month, day_of_month)


EXAMPLE_CASES = {
    "cohort_shares": (
        "cohort = 'BASE' AND scope = 'statewide' AND race IN ('White', 'Black', 'API')",
        "race members matched share",
        [("White", 2, 3, 2 / 3), ("Black", 1, 3, 1 / 3), ("API", 0, 3, 0.0)],
    ),
    "returned_vs_outstanding": (
        "level = 'state' OR CountyName = 'Birch'",
        "CountyName lean returned outstanding",
        [
            *[(None, "Dem", 2, 1), (None, "Rep", 2, 1), (None, "Unknown", 3, 1)],
            *[
                ("Birch", "Dem", 0, 1),
                ("Birch", "Rep", 1, 0),
                ("Birch", "Unknown", 1, 1),
            ],
        ],
    ),
    "all_elections_summary": (
        "true",
        "election_name TotalMatchedVoters VotedCount OutCount CountyCount PrecinctCount",
        [("fall", 9, 7, 3, 3, 8), ("spring", 1, 1, 0, 1, 1)],
    ),
    "dashboard_tables": (
        "table_name = 'counties' OR scope = '01'",
        "table_name position CountyName VotedCount OutCount",
        [
            *[
                ("counties", 0, None, 6, 3),
                ("counties", 1, "Alder", 4, 1),
                ("counties", 2, "Birch", 2, 2),
            ],
            *[("counties", 3, "Cedar", 0, 0), ("district_counties", 0, None, 0, 0)],
        ],
    ),
    "report_reconciliation": (
        "expected = 7",
        "report found gap",
        [
            *[
                ("precincts", 7, 0),
                ("counties", 6, -1),
                ("districts", 6, -1),
                ("district_counties", 0, -7),
            ],
            *[("methods", 8, 1), ("daily", 6, -1), ("cohort", 7, 0)],
        ],
    ),
    "locality_data_quality": (
        "true",
        "",
        [
            *[("ALDER CO", 5, 1, 0, 1, 0, 0, 0.8), ("BIRCH CO", 4, 0, 1, 0, 0, 0, 1.0)],
            *[("CEDAR CO", 1, 0, 0, 0, 0, 0, 1.0), ("NOWHERE", 1, 1, 0, 0, 0, 1, 0.0)],
        ],
    ),
    "reporting_lag": (
        "true",
        "",
        [
            *[
                ("fall", "ALDER CO", 6, 0, 30.0, 40, 40),
                ("fall", "BIRCH CO", 3, 0, 16 / 3, 15, 15),
            ],
            *[
                ("fall", "NOWHERE", 1, 0, 29.0, 29, 29),
                ("spring", "ALDER CO", 1, 0, 202.0, 202, 202),
            ],
        ],
    ),
    "locality_reporting_gaps": (
        "true",
        "",
        [
            *[
                ("ALDER CO", day(9, 22), day(11, 3), 43),
                ("BIRCH CO", day(9, 18), day(10, 18), 31),
            ],
            *[
                ("BIRCH CO", day(10, 21), day(11, 3), 14),
                ("CEDAR CO", day(9, 18), day(11, 3), 47),
            ],
        ],
    ),
    "district_code_audit": (
        "source = 'baseline_turnout' OR district_code IN ('001', 'n/a')",
        "district_code district row_count",
        [
            ("0", None, 1),
            ("01", "01", 1),
            ("1", "01", 3),
            ("001", "01", 5),
            ("n/a", None, 1),
        ],
    ),
    "expected_vote_by_district": (
        "true",
        "",
        [
            *[
                ("01", "InPerson", 1, 1, 0.9, 0.9),
                ("01", "Mail", 3, 2, 0.6, 0.3),
                (None, "InPerson", 1, 0, 0.0, None),
            ],
            *[("02", "InPerson", 1, 1, 0.499, 0.499), ("02", "Mail", 1, 1, 0.8, 0.8)],
        ],
    ),
    "race_representation_gap": (
        "scope = 'statewide' AND race IN ('White', 'Black')",
        "",
        [
            ("statewide", "White", 0.2, 0.44, 0.3, 0.2, 0.2),
            ("statewide", "Black", 0.2, 1.1, 0.6, None, 0.5),
        ],
    ),
    "cohorts_on_current_districts": (
        "cohort = 'EXTRA' OR cohort = 'BASE'",
        "cohort current_district White Black Other Unmatched moved",
        [
            *[
                ("EXTRA", "01", 1, 0, 0, 0, 0),
                ("EXTRA", "02", 0, 0, 1, 0, 0),
                ("EXTRA", None, 0, 0, 0, 1, 0),
            ],
            *[("BASE", "01", 2, 1, 0, 0, 0), ("BASE", None, 0, 0, 0, 1, 0)],
        ],
    ),
    "pace_vs_prior_cycle": (
        "scope = 'statewide' AND (days_out IN (14, 15) OR days_out >= 46)",
        "days_out current_returned prior_returned pace",
        [(14, 7, 3, 7 / 3), (15, 6, 2, 3.0), (46, 2, 0, None)],
    ),
    "early_vote_history": (
        "true",
        "",
        [
            *[
                ("early", "early", True, True, True, 1),
                ("early", "other", True, True, True, 1),
            ],
            *[
                ("other", "none", False, True, True, 1),
                ("none", "none", False, True, True, 2),
            ],
            *[
                ("none", "early", False, False, True, 1),
                ("none", "none", False, False, True, 5),
            ],
            *[
                ("none", "none", False, True, False, 2),
                ("early", "none", False, False, False, 1),
            ],
            *[
                ("none", "early", False, False, False, 1),
                ("none", "none", True, False, False, 1),
            ],
        ],
    ),
    "lapsed_early_voters": (
        "true",
        "precinct_name lean kept lapsed gained",
        [
            ("A1", "Dem", 1, 0, 0),
            ("A1", "Rep", 0, 0, 1),
            ("A2", "Dem", 0, 0, 1),
            ("B1", "Unknown", 0, 0, 1),
        ],
    ),
    "method_switching": (
        "true",
        "",
        [
            *[
                ("Dem", "Mail", "Mail", 1, 1.0),
                ("Dem", "None", "Mail", 1, 1.0),
                ("Rep", "Mail", "InPerson", 1, 1.0),
            ],
            *[("Rep", "None", "InPerson", 1, 1.0), ("Unknown", "Mail", "None", 1, 1.0)],
            *[
                ("Unknown", "None", "Mail", 2, 2 / 3),
                ("Unknown", "None", "InPerson", 1, 1 / 3),
            ],
        ],
    ),
    "precinct_turnout_rates": (
        "county_name <=> 'Alder' OR county_name IS NULL",
        "precinct_name registered voted rate county_rank",
        [
            ("A1", 3, 2, 2 / 3, 1),
            ("A2", 2, 1, 0.5, 2),
            ("r9", 0, 1, None, None),
            ("r1", 0, 1, None, None),
        ],
    ),
    "turnout_cube": (
        "totaled IN (13, 15)",
        "lean registered voted rate",
        [
            (None, 11, 5, 5 / 11),
            ("Dem", 5, 2, 0.4),
            ("Rep", 3, 2, 2 / 3),
            ("Unknown", 3, 1, 1 / 3),
        ],
    ),
    "top_outstanding_precincts": (
        "true",
        "CD position PrecinctName OutCount DemOutCount RepOutCount cumulative_share",
        [
            ("01", 1, "A2", 1, 0, 1, 1.0),
            ("02", 1, "B1", 1, 0, 0, 0.5),
            ("02", 2, "B2", 1, 1, 0, 1.0),
        ],
    ),
    "county_score_deciles": (
        "county_name = 'Alder'",
        "decile registered min_score voted",
        [
            (1, 1, 5.0, 0),
            (3, 1, 10.0, 1),
            (5, 1, 50.0, 1),
            (7, 1, 90.0, 1),
            (9, 1, 95.0, 0),
        ],
    ),
    "ballot_problem_rates": (
        "scope = 'statewide' AND race IN ('White', 'Other')",
        "race voters with_problem resolved problem_rate resolved_share",
        [("White", 3, 0, 0, 0.0, None), ("Other", 2, 1, 0, 0.5, 0.0)],
    ),
    "county_daily_trend": (
        "county_name = 'Alder' AND return_date IN ('2026-09-18', '2026-09-21', '2026-09-25')",
        "return_date returned dem rep cum_returned mean_7d",
        [
            (day(9, 18), 2, 2, 0, 2, 2.0),
            (day(9, 21), 2, 0, 1, 4, 1.0),
            (day(9, 25), 0, 0, 0, 4, 2 / 7),
        ],
    ),
    "return_timing_percentiles": (
        "method = 'Mail'",
        "county_name lean returned p10 p50 p90",
        [
            ("Alder", "Dem", 2, 46, 46, 54),
            ("Alder", "Unknown", 1, 43, 43, 43),
            ("Birch", "Unknown", 1, 15, 15, 15),
        ],
    ),
}

_PRECINCT_R1_FIELDS = ("True", "ALDER CO", "r1")
# Four weeks of loads, with none in week three. Voters 1 and 2 are the same person; voter 3 has three voter file rows.
HISTORY_TABLES = {
    "ballots": [
        (1, "fall", "Issued", None, *_PRECINCT_R1_FIELDS, "01", "2026-10-01"),
        (3, "fall", "Issued", None, *_PRECINCT_R1_FIELDS, "07", "2026-10-01"),
        (4, "fall", "Issued", None, *_PRECINCT_R1_FIELDS, "01", "2026-10-01"),
        (4, "fall", "Issued", None, *_PRECINCT_R1_FIELDS, "01", "2026-10-08"),
        (1, "fall", "Marked", "2026-10-05", *_PRECINCT_R1_FIELDS, "01", "2026-10-08"),
        (
            2,
            "fall",
            "On Machine",
            "2026-10-06",
            *_PRECINCT_R1_FIELDS,
            "01",
            "2026-10-08",
        ),
        (5, "fall", "Marked", "2026-10-05", *_PRECINCT_R1_FIELDS, "1", "2026-10-08"),
        (
            6,
            "fall",
            "marked ",
            "2026-10-07",
            "True",
            " birch co",
            "r7",
            "02",
            "2026-10-08",
        ),
        (4, "fall", "Marked", "2026-10-05", *_PRECINCT_R1_FIELDS, "01", "2026-10-22"),
        (5, "fall", "Marked", "2026-10-07", *_PRECINCT_R1_FIELDS, "1", "2026-10-22"),
        (7, "fall", "Issued", None, "True", "NOWHERE", "r8", None, "2026-10-22"),
    ],
    "voters": [
        *[
            (1, 101, "Alder", "A1", "sd"),
            (2, 101, "Alder", "A1", "sd"),
            (4, 104, "Alder", "A1", "sr", None, "002"),
        ],
        *[
            (3, 103, "Birch", "B1", "sr"),
            (3, 103, "Birch", "B1", "sr"),
            (3, 103, "Birch", "B2", "sr"),
        ],
    ],
    "locality_map": [
        ("ALDER CO", "Alder"),
        ("ALDER CO", "Alder"),
        ("BIRCH CO", "Birch"),
    ],
    "prior_ballots": [(3, "Marked", "2025-10-01", "01")],
    "voter_updates": [
        (1, "2026-10-02", "upsert", 1, 101, "Birch", "B1", "sr"),
        (2, "2026-10-10", "delete", 2),
        (3, "2026-10-03", "upsert", 9, 109, "Alder", "A1", "sd"),
    ],
    "election_cycles": CYCLES,
}
HISTORY_CASES = {
    "duplicate_key_audit": (
        "true",
        "",
        [("voters", "3", 3, 2, 1, 2), ("locality_map", "ALDER CO", 2, 1, 5, 5)],
    ),
    "daily_restatements": (
        "true",
        "",
        [(day(10, 5), 2, 1, 1, 2), (day(10, 6), 1, 0, 0, 1), (day(10, 7), 0, 1, 0, 1)],
    ),
    "voter_identity_clusters": ("true", "", [(1, 1, 2, 2), (2, 1, 2, 2)]),
    "stray_district_records": ("true", "", [(3, "ALDER CO", "r1", "07", "01", 4)]),
    "precinct_name_crosswalk": (
        "true",
        "",
        [("ALDER CO", "r1", "Alder", "A1", 4, 3, 0.75)],
    ),
    "county_mismatch_flows": ("true", "", [("Birch", "Alder", 1, 0)]),
    "county_turnout_folded": (
        "true",
        "CountyName VotedCount OutCount",
        [("ALDER", 8, 0), ("BIRCH", 1, 6)],
    ),
    "status_transitions": ("true", "", [("fall", "Issued", "Marked", 2, 2, 14.0)]),
    "registration_flows": (
        "true",
        "",
        [("Alder", 1, 0, 1, 1, -1), ("Birch", 0, 1, 0, 0, 1)],
    ),
    "lapsed_early_voters": ("lapsed > 0", "", [("Birch", "B1", "Rep", 0, 1, 0, 1)]),
    "cohorts_on_current_districts": (
        "moved > 0",
        "cohort current_district Other moved",
        [("NOW", "02", 1, 1)],
    ),
    "lean_at_receipt": (
        "true",
        "",
        [
            ("Dem", "Rep", "Rep", 1),
            ("Dem", "Dem", "Unknown", 1),
            (*["Rep"] * 3, 1),
            (*["Unknown"] * 3, 1),
        ],
    ),
    "mail_return_curve": (
        "true",
        "",
        [
            ("Dem", 4, 1, 1, 0, 0.0),
            ("Rep", 4, 2, 1, 0, 0.5),
            ("Rep", 33, 1, 0, 1, 0.5),
            ("Unknown", 12, 1, 0, 1, 1.0),
        ],
    ),
    "load_health": (
        "ledger_rows > 0 OR suspect",
        "",
        [
            *[(day(10, 1), 3, 3, 1, 0, False), (day(10, 8), 5, 4, 2, 1, False)],
            *[(day(10, 15), 0, 0, 0, 2, True), (day(10, 22), 3, 3, 2, 0, False)],
        ],
    ),
    "ledger_repair": (
        "true",
        "person_id voter_id ballot_status merged_rows county_name precinct_name place_source "
        "district district_repaired",
        [
            (1, 1, "Marked", 2, "Alder", "A1", "voter_file", "01", False),
            (3, 3, "Issued", 1, "Birch", "B1", "voter_file", "01", True),
            (4, 4, "Marked", 1, "Alder", "A1", "voter_file", "01", False),
            (5, 5, "Marked", 1, "Alder", "A1", "crosswalk", "01", False),
            (6, 6, "marked ", 1, "Birch", "r7", "locality", "02", False),
            (7, 7, "Issued", 1, None, "r8", "none", None, False),
        ],
    ),
}
CASES = {"worked": EXAMPLE_CASES, "history": HISTORY_CASES}


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("history"), **HISTORY_TABLES)


@pytest.mark.parametrize(
    ("tables", "name"),
    [(tables, name) for tables, cases in CASES.items() for name in cases],
)
def test_job_returns_expected_rows(spark, request, tables, name):
    condition, columns, expected = CASES[tables][name]
    result_df = JOBS[name](spark, request.getfixturevalue(tables))
    assert_same_rows(
        collect_sorted_rows(result_df.filter(condition), *columns.split()), expected
    )


def test_flags_anomalies_when_counties_report_on_different_days(spark, tmp_path):
    receipts = [("ALDER CO", "2026-10-01"), ("BIRCH CO", "2026-10-02")] * 20
    ballots = [
        (voter_id, "fall", "Marked", receipt_ts, "False", locality)
        for voter_id, (locality, receipt_ts) in enumerate(receipts)
    ]
    data_dir = write_tables(
        tmp_path,
        ballots=ballots,
        locality_map=HISTORY_TABLES["locality_map"][1:],
        election_cycles=CYCLES,
    )
    anomalies_df = JOBS["daily_volume_anomalies"](spark, data_dir).filter(
        "county_name = 'Alder'"
    )
    expected = [
        ("Alder", day(10, 1), 20, 10.0, 10**0.5),
        ("Alder", day(10, 2), 0, 10.0, -(10**0.5)),
    ]
    assert_same_rows(collect_sorted_rows(anomalies_df), expected)


def test_audit_sample_selects_voters_with_lowest_hashes(spark, worked):
    sample_df = JOBS["audit_sample"](spark, worked, at_least=2).filter(
        "locality_name = 'ALDER CO' AND method = 'Mail'"
    )
    expected_ids = sorted(
        (1, 3, 11),
        key=lambda voter_id: sha256(f"audit-1:{voter_id}".encode()).hexdigest(),
    )[:2]
    assert collect_sorted_rows(sample_df, "voter_id", "stratum_size", "weight") == [
        (voter_id, 3, 1.5) for voter_id in sorted(expected_ids)
    ]


def test_precinct_search_filters_by_county(spark, worked):
    result_df = JOBS["dashboard_tables"](
        spark, worked, text="b1", county="Birch"
    ).filter("table_name = 'precinct_search'")
    assert collect_sorted_rows(
        result_df, "scope", "position", "CD", "VotedCount", "OutCount"
    ) == [
        ("Birch", 0, None, 2, 1),
        ("Birch", 1, "02", 1, 1),
        ("Birch", 2, "2", 1, 0),
    ]
