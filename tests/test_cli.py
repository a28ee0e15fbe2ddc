"""Tests for the command-line interface."""

import json

import pytest

from earlytally.cli import JOBS, STREAMS, main
from tests.made_up import EXAMPLE_TABLES
from tests.support import collect_sorted_rows, write_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(capsys.readouterr().out.split()) >= JOBS.keys() | STREAMS.keys()


def test_writes_output_to_directory_named_after_job(spark, worked, tmp_path):
    main(["name_search", "--data", worked, "--out", str(tmp_path), "--text", "cedar"])
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "name_search")), "CountyName"
    ) == [("Cedar",)]


def test_report_uses_as_of_date_and_source_overrides(spark, worked, tmp_path):
    write_rows(tmp_path / "ledger.parquet", "ballots", EXAMPLE_TABLES["ballots"][:4])
    (tmp_path / "sources.json").write_text(
        json.dumps({"ballots": {"path": str(tmp_path / "ledger.parquet")}})
    )
    source_args = ["--data", worked, "--sources", str(tmp_path / "sources.json")]
    main(["daily_trend", *source_args, "--out", str(tmp_path), "--as-of", "2026-09-21"])
    assert collect_sorted_rows(
        spark.read.json(str(tmp_path / "daily")), "ReturnDate", "TotalReturned"
    ) == [("2026-09-18", 1)]


def test_stream_processes_available_data_and_stops(spark, tmp_path):
    write_rows(
        tmp_path / "landing" / "load.parquet", "ballots", EXAMPLE_TABLES["ballots"]
    )
    main(
        [
            "stream_repeat_return_alerts",
            "--landing",
            str(tmp_path / "landing"),
            "--out",
            str(tmp_path / "out"),
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / "alerts" / "changes")), "voter_id"
    ) == [(1,)]
    assert spark.streams.active == []
