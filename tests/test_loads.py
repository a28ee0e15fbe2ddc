"""Test that stored tables stay correct across reruns, reloads and interrupted runs."""

import logging
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from earlytally import Season
from earlytally.errors import SchemaError
from earlytally.plans.loads.backfill import morning_backfill
from earlytally.plans.loads.snapshot import TABLES, open_snapshot, source_snapshot
from earlytally.plans.loads.upkeep import (
    incremental_precinct_refresh,
    voter_file_upsert,
)
from earlytally.plans.statements import load_statement
from earlytally.sinks.batch_tables import BatchTable, KeyedTable
from earlytally.sources.readers import folder_sources
from tests.support import (
    assert_same_rows,
    read_column,
    fail_on_read,
    collect_sorted_rows,
    write_tables,
)


def list_data_files(folder: Path) -> set[Path]:
    return set(folder.rglob("part-*"))


def test_snapshot_matches_source_tables(spark, dirty, worked, tmp_path):
    source_snapshot(spark, worked, tmp_path)
    source_snapshot(spark, dirty, tmp_path)
    season = Season(spark, dirty)
    snapshot_tables = open_snapshot(spark, tmp_path)
    for name in TABLES:
        assert_same_rows(
            collect_sorted_rows(snapshot_tables[name]),
            collect_sorted_rows(season.table(name)),
        )
    for election in ("", "Fall "):
        election_ballots_df = open_snapshot(spark, tmp_path, election)["ballots"]
        assert collect_sorted_rows(election_ballots_df) == collect_sorted_rows(
            season.for_election(election).ledger()
        )


def test_schema_error_preserves_snapshot_and_failed_copy_invalidates_it(
    spark, worked, tmp_path
):
    source_snapshot(spark, worked, tmp_path)
    files_before = list_data_files(tmp_path)
    prior_df = Season(spark, worked).table("prior_ballots")
    with pytest.raises(SchemaError, match="prior_ballots.receipt_ts"):
        source_snapshot(
            spark,
            {**folder_sources(worked), "prior_ballots": prior_df.drop("receipt_ts")},
            tmp_path,
        )
    assert list_data_files(tmp_path) == files_before
    with pytest.raises(PySparkException):
        source_snapshot(
            spark,
            {**folder_sources(worked), "prior_ballots": fail_on_read(prior_df)},
            tmp_path,
        )
    with pytest.raises(FileNotFoundError):
        open_snapshot(spark, tmp_path)


def test_batch_table_ignores_partial_batch_and_rejects_overwriting_earlier_batch(
    spark, tmp_path
):
    table = BatchTable(spark, tmp_path)
    table.write(spark.range(2), 0)
    (tmp_path / "batch=1").mkdir()
    (tmp_path / "batch=1" / "part-0.parquet").write_text("a made-up torn file")
    assert (table.next_batch(), table.read().count()) == (1, 2)
    table.write(spark.range(3), 1)
    assert table.read().count() == 5
    with pytest.raises(ValueError, match="later batches"):
        table.write(spark.range(1), 0)


def test_compaction_preserves_rows_and_merge_results(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], compact_every=2)
    batches = [
        [(1, 9), (None, 9), (2, 9)],
        [(1, 5)],
        [(1, 7), (None, 4)],
        [(3, 1)],
        [(2, 8), (None, 6)],
    ]
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        table.merge(
            spark.createDataFrame(batches[batch_id], "key int, low int"),
            batch_id,
            {"low": "min"},
        )
    assert collect_sorted_rows(table.current(), "key", "low") == [
        (None, 4),
        (1, 5),
        (2, 8),
        (3, 1),
    ]
    assert collect_sorted_rows(table.signed_changes("low", after=3)) == [
        (2, -1, 9),
        (2, 1, 8),
    ]
    assert {Path(file).parent.name for file in table.current().inputFiles()} == {
        "batch=3",
        "batch=4",
    }


def test_voter_upsert_is_idempotent(spark, dirty, tmp_path):
    first_run_df = voter_file_upsert(spark, dirty, tmp_path / "once")
    second_run_df = voter_file_upsert(
        spark, {**folder_sources(dirty), "voters": first_run_df}, tmp_path / "twice"
    )
    assert_same_rows(
        collect_sorted_rows(second_run_df), collect_sorted_rows(first_run_df)
    )
    changes = zip(
        *(
            read_column(dirty, "voter_updates", name)
            for name in ("change_id", "change_type", "voter_id")
        )
    )
    invalid_changes = [
        (change_id,)
        for change_id, change_type, voter_id in changes
        if voter_id is None or change_type not in ("upsert", "delete")
    ]
    assert_same_rows(
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "once" / "quarantine")), "change_id"
        ),
        invalid_changes,
    )


def test_late_arriving_upsert_does_not_undo_delete(spark, tmp_path):
    for name, change in {
        "first": (1, "2026-10-05", "delete", 7),
        "late": (2, "2026-10-01", "upsert", 7),
    }.items():
        input_dir = write_tables(
            tmp_path / name, voters=[(7,), (8,)], voter_updates=[change]
        )
        assert collect_sorted_rows(
            voter_file_upsert(spark, input_dir, tmp_path / "out"), "voter_id"
        ) == [(8,)]


def test_rejects_overwriting_table_that_is_being_read(spark, worked, tmp_path):
    stored_df = voter_file_upsert(spark, worked, tmp_path / "with blank")
    with pytest.raises(ValueError, match="read from it"):
        voter_file_upsert(
            spark,
            {**folder_sources(worked), "voters": stored_df},
            tmp_path / "with blank",
        )
    assert stored_df.count() == 11


def test_backfill_overwrites_only_requested_partition(spark, dirty, tmp_path):
    history = collect_sorted_rows(morning_backfill(spark, dirty, tmp_path))
    files_before = list_data_files(tmp_path)
    assert (
        collect_sorted_rows(
            morning_backfill(spark, dirty, tmp_path, [date(2026, 10, 5)])
        )
        == history
    )
    assert {file.parent.name for file in files_before ^ list_data_files(tmp_path)} == {
        "morning=2026-10-05"
    }
