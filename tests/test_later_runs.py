"""Test reruns of every stateful job with a different input delivery. All data is synthetic."""

import json
import logging
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from earlytally import Season
from earlytally.errors import NoElectionError
from earlytally.plans.loads.changes import ChangeLog, ledger_change_capture
from earlytally.plans.loads.morning import delivered_files_refresh
from earlytally.plans.loads.upkeep import (
    StoredPrecinctReport,
    incremental_precinct_refresh,
    voter_file_upsert,
)
from earlytally.plans.reports.site import describe_site, static_site_publish
from earlytally.plans.sketches.estimates import approx_distinct_voters
from earlytally.sinks import files
from earlytally.sinks.outputs import merge_table, read_report, write_report, write_table
from earlytally.workspace import cached
from tests.made_up import EXAMPLE_TABLES
from tests.support import (
    fail_on_read,
    collect_sorted_rows,
    spark_settings,
    write_tables,
)

EXPECTED_OUTPUTS = [
    ("cds", 4, 6),
    ("counties", 3, 6),
    ("daily", 3, 6),
    ("metadata", 1, None),
    ("precincts", 8, 7),
    ("race", 5, 7),
    ("summary", 1, 7),
]


def ballot(
    voter_id: int, loaded_ts: str, status: str = "Marked", election: str = "fall"
) -> tuple:
    return (
        voter_id,
        election,
        status,
        loaded_ts if status == "Marked" else None,
        "True",
        "ALDER CO",
        "r1",
        "01",
        loaded_ts,
    )


@pytest.fixture
def delivery(tmp_path_factory):
    return lambda **tables: write_tables(tmp_path_factory.mktemp("delivery"), **tables)


def test_daily_load_split_across_deliveries_is_counted_exactly_once(
    spark, delivery, tmp_path
):
    rows = [
        ballot(1, "2026-10-01"),
        ballot(2, "2026-10-21"),
        ballot(3, "2026-10-21"),
        ballot(3, "2026-10-22"),
    ]
    for delivered_count, expected_live_rows, expected_voters in (
        (2, 2, 2),
        (3, 3, 3),
        (3, 3, 3),
        (4, 4, 3),
        (4, 4, 3),
    ):
        input_dir = delivery(ballots=rows[:delivered_count])
        estimates_df = approx_distinct_voters(spark, input_dir, tmp_path).filter(
            "level = 'election'"
        )
        assert collect_sorted_rows(estimates_df, "live_rows", "approx_voters") == [
            (expected_live_rows, expected_voters)
        ]
        if delivered_count < 4:
            incremental_precinct_refresh(spark, input_dir, tmp_path)
            assert collect_sorted_rows(
                StoredPrecinctReport(Season(spark, input_dir), tmp_path).current(),
                "VotedCount",
            ) == [(expected_voters,)]
    incremental_df = approx_distinct_voters(
        spark, delivery(ballots=[ballot(4, "2026-10-23")]), tmp_path
    )
    assert collect_sorted_rows(
        incremental_df.filter("level = 'election'"), "live_rows", "approx_voters"
    ) == [(5, 4)]


def test_voter_who_moves_then_votes_is_removed_from_old_county(
    spark, delivery, tmp_path
):
    issued = ballot(1, "2026-10-01", "Issued")
    returned = ballot(1, "2026-10-21")
    incremental_precinct_refresh(
        spark, delivery(ballots=[issued], voters=[(1, 101, "Alder", "A1")]), tmp_path
    )
    after_move_dir = delivery(
        ballots=[issued, returned], voters=[(1, 101, "Birch", "B1")]
    )
    assert collect_sorted_rows(
        incremental_precinct_refresh(spark, after_move_dir, tmp_path)
    ) == [
        ("Alder", "A1", "01", "removed", 0, 0, 1, 0),
        ("Birch", "B1", "01", "added", 0, 1, 0, 0),
    ]
    stored_df = StoredPrecinctReport(Season(spark, after_move_dir), tmp_path).current()
    assert collect_sorted_rows(stored_df, "CountyName", "VotedCount", "OutCount") == [
        ("Birch", 1, 0)
    ]


def test_incremental_refresh_pushes_down_watermark_and_tracks_current_election(
    spark, delivery, tmp_path, capsys
):
    rows = [ballot(1, "2026-09-01", election="winter"), ballot(2, "2026-10-21")]
    season = Season(spark, delivery(ballots=rows))
    incremental_precinct_refresh(spark, season, tmp_path)
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "9999"}):
        StoredPrecinctReport(season, tmp_path).unseen(season.ledger()).explain()
    assert (
        "GreaterThanOrEqual(loaded_ts,2026-10-21"
        in capsys.readouterr().out.partition("PushedFilters")[2]
    )

    later_season = Season(
        spark, delivery(ballots=[*rows, ballot(3, "2026-12-01", election="winter")])
    )
    incremental_precinct_refresh(spark, later_season, tmp_path)
    assert collect_sorted_rows(
        StoredPrecinctReport(later_season, tmp_path).current(), "VotedCount"
    ) == [(2,)]


def test_voter_quarantine_retains_earlier_deliveries(spark, delivery, tmp_path):
    first = (1, "2026-10-01", "erase", 7)
    second = (2, "2026-10-02", "upsert", None)
    for changes in ([first], [second], [second]):
        voter_file_upsert(spark, delivery(voter_updates=changes), tmp_path)
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_sorted_rows(quarantine_df, "change_id", "reason") == [
        (1, "unknown_change_type"),
        (2, "no_voter_id"),
    ]


def test_failed_write_preserves_published_report(spark, tmp_path):
    write_report(spark.range(2), tmp_path, "counts")
    with pytest.raises(PySparkException):
        write_report(fail_on_read(spark.range(5)), tmp_path, "counts")
    assert collect_sorted_rows(read_report(spark, tmp_path, "counts", "id bigint")) == [
        (0,),
        (1,),
    ]


def test_failed_write_preserves_stored_table(spark, tmp_path):
    write_table(spark.range(2), tmp_path, "ids")
    with pytest.raises(PySparkException):
        write_table(fail_on_read(spark.range(5)), tmp_path, "ids")
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "ids"))) == [
        (0,),
        (1,),
    ]


def test_overwritten_table_is_not_read_from_stale_cache(spark, tmp_path):
    with cached(write_table(spark.range(2), tmp_path, "ids")) as cached_df:
        assert cached_df.count() == 2
        assert write_table(spark.range(3), tmp_path, "ids").count() == 3


def test_interrupted_table_swap_preserves_existing_rows(spark, tmp_path, monkeypatch):
    def fail_on_final_move(session, source: str, target: str, move=files.move) -> None:
        if target == f"{tmp_path}/ids":
            raise InterruptedError("a crash made up for the test")
        move(session, source, target)

    merge_table(spark.range(1), tmp_path, "ids", "id")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", fail_on_final_move)
        merge_table(spark.range(1, 2), tmp_path, "ids", "id")
    assert collect_sorted_rows(
        merge_table(spark.range(2, 3), tmp_path, "ids", "id")
    ) == [(0,), (1,), (2,)]


def test_delivered_files_produce_reports_without_load_timestamp(
    spark, delivery, tmp_path
):
    lines = [
        (
            line_no,
            f"file {line_no % 2}",
            ",".join(str(field or "") for field in row[:8]),
        )
        for line_no, row in enumerate(EXAMPLE_TABLES["ballots"])
    ]
    tables = EXAMPLE_TABLES | {"ballots": []}
    with pytest.raises(NoElectionError):
        delivered_files_refresh(
            spark, delivery(**tables, ledger_lines=[(99, "torn", "1,fa")]), tmp_path
        )
    assert not (tmp_path / "reports").exists()
    delivered_files_refresh(
        spark, delivery(**tables, ledger_lines=lines[::2]), tmp_path
    )
    summary_df = delivered_files_refresh(
        spark, delivery(**tables, ledger_lines=lines[1::2]), tmp_path
    )
    assert collect_sorted_rows(summary_df) == sorted(
        [*EXPECTED_OUTPUTS, ("ledger", 19, None), ("quarantine", 1, None)]
    )


def test_site_files_have_stable_paths_and_survive_failed_runs(spark, worked, tmp_path):
    def read_site_data() -> dict[str, object]:
        documents = {
            path.stem: json.loads(path.read_bytes())
            for path in tmp_path.glob("data/*.json")
        }
        lines = (
            line
            for part in documents["precincts"]
            for line in Path(tmp_path, part).read_bytes().splitlines()
        )
        return documents | {"precincts": list(map(json.loads, lines))}

    def make_failing_writer(failing_output: str):
        return lambda report, folder, name, *args: write_report(
            fail_on_read(report) if name == failing_output else report,
            folder,
            name,
            *args,
        )

    assert (
        collect_sorted_rows(
            static_site_publish(spark, worked, tmp_path),
            "output",
            "records",
            "returned",
        )
        == EXPECTED_OUTPUTS
    )
    initial_data = read_site_data()
    assert [row["CountyName"] for row in initial_data["counties"]] == [
        "Alder",
        "Birch",
        "Cedar",
    ]
    assert [row["CountyName"] for row in initial_data["precincts"]] == [
        None,
        *["Alder"] * 3,
        *["Birch"] * 3,
        "Cedar",
    ]
    assert initial_data["summary"]["VotedCount"] == 7

    with pytest.raises(PySparkException):
        static_site_publish(
            spark,
            worked,
            tmp_path,
            date(2026, 10, 21),
            write=make_failing_writer("precincts"),
        )
    assert read_site_data() == initial_data
    static_site_publish(
        spark, worked, tmp_path, date(2026, 10, 21), write=make_failing_writer("race")
    )
    assert (read_site_data()["race"], len(read_site_data()["daily"])) == (
        initial_data["race"],
        4,
    )
    assert ("daily", "data/daily.json", 4, 7) in collect_sorted_rows(
        describe_site(spark, str(tmp_path))
    )


def test_change_log_captures_and_replays_snapshots(spark, delivery, tmp_path):
    snapshots = [
        [(1, ""), (1, ""), (None, "a")],
        [(1, ""), (1, None), (None, "a")],
        [(1, None), (None, "A")],
    ]
    for rows in (*snapshots, snapshots[-1]):
        change_log_df = ledger_change_capture(spark, delivery(ballots=rows), tmp_path)
    assert collect_sorted_rows(
        change_log_df,
        "snapshot_no",
        "voter_id",
        "election_name",
        "copies_before",
        "copies_after",
    ) == [
        (1, None, "a", 0, 1),
        (1, 1, "", 0, 2),
        (2, 1, None, 0, 1),
        (2, 1, "", 2, 1),
        (3, None, "A", 0, 1),
        (3, None, "a", 1, 0),
        (3, 1, "", 1, 0),
    ]
    replayed_df = ChangeLog(spark, tmp_path / "ledger_changes").replay(through=2)
    assert collect_sorted_rows(replayed_df, "voter_id", "election_name", "copies") == [
        (None, "a", 1),
        (1, None, 1),
        (1, "", 1),
    ]
