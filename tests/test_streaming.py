"""Tests that streaming jobs match batch results when given dirty data in micro-batches with one injected failure."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from earlytally import Season
from earlytally.functions.voters import clean_district, race_group
from earlytally.plans.loads.upkeep import voter_file_upsert
from earlytally.plans.reports.turnout import county_turnout
from earlytally.plans.statements import load_statement
from earlytally.sources.readers import read_stream
from earlytally.streaming.ledger import LiveBestBallots
from earlytally.streaming.monitors import (
    LocalityActivity,
    OverdueMail,
    RepeatReturnAlerts,
)
from earlytally.streaming.reports import (
    LiveCountyTurnout,
    LiveDailyTrend,
    LiveRegistrationMix,
)
from tests.support import (
    data_folder,
    in_order,
    collect_sorted_rows,
    track_rows_read,
    spark_settings,
    write_rows,
)

MAIL_STATUSES = ("Marked", "Pre-Processed")


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture(scope="module")
def season(spark, dirty):
    return Season(spark, dirty)


@pytest.fixture(scope="module")
def ledger(season):
    return season.table("ballots").orderBy("loaded_ts").collect()


class StreamHarness:
    """Writes batches of rows to a landing directory and processes each one with a new job instance."""

    def __init__(self, kind, season, base_dir, **options):
        self.new_job = lambda: kind(season, base_dir / "job", **options)
        self.landing = base_dir / "landing"
        self.deliveries = 0

    def land(self, rows):
        job = self.new_job()
        self.deliveries += 1
        write_rows(self.landing / f"{self.deliveries}.parquet", job.table, rows)
        return job, read_stream(
            job.season.spark, str(self.landing), job.table, files_per_batch=1
        )

    def deliver(self, rows):
        job, stream_df = self.land(rows)
        job.catch_up(stream_df)
        return job

    def crash_after_storing(self, rows):
        job, stream_df = self.land(rows)
        original_store = job.store

        def store_and_crash(batch_df, batch_id):
            original_store(batch_df, batch_id)
            raise InterruptedError("a crash made up for the test")

        job.store = store_and_crash
        with pytest.raises(StreamingQueryException, match="made up"):
            job.catch_up(stream_df)

    def in_thirds(self, rows):
        """Process rows in three batches. The second fails after its write but before Spark commits it, forcing a replay."""
        batch_size = len(rows) // 3
        self.deliver(rows[:batch_size])
        self.crash_after_storing(rows[batch_size : 2 * batch_size])
        return self.deliver(rows[2 * batch_size :])


def group_by_voter(ledger):
    rows_by_voter = defaultdict(list)
    for row in ledger:
        if row.election_name is not None and row.voter_id:
            rows_by_voter[row.election_name, row.voter_id].append(row)
    return rows_by_voter.items()


def get_first_load_time(rows, statuses, dated=True):
    matching_rows = [
        row
        for row in rows
        if row.ballot_status in statuses and (row.receipt_ts or not dated)
    ]
    return min((row.loaded_ts for row in matching_rows), default=None)


def test_county_turnout(spark, season, ledger, tmp_path):
    job = StreamHarness(LiveCountyTurnout, season, tmp_path).in_thirds(ledger[::-1])
    elections = {row.election_name for row in ledger} - {None}
    expected = [
        (name, *row)
        for name in elections
        for row in collect_sorted_rows(county_turnout(spark, season.for_election(name)))
    ]
    assert collect_sorted_rows(job.current()) == in_order(expected)


def test_county_row_is_deleted_when_its_only_ballot_is_superseded(season, tmp_path):
    harness = StreamHarness(LiveCountyTurnout, season, tmp_path)
    after_issue = harness.deliver(
        [(9999, "fall", "Issued", None, "True", "ALDER CO", None, None, "2026-10-01")]
    )
    assert collect_sorted_rows(
        after_issue.current(), "CountyName", "VotedCount", "OutCount"
    ) == [("Alder", 0, 1)]
    after_return = harness.deliver(
        [
            (
                9999,
                "fall",
                "Marked",
                "2026-10-05",
                "True",
                "MILLBROOK CO",
                None,
                None,
                "2026-10-06",
            )
        ]
    )
    assert collect_sorted_rows(
        after_return.current(), "CountyName", "VotedCount", "OutCount"
    ) == [("Millbrook", 1, 0)]


def test_stream_text_is_normalized_like_static_tables(season, tmp_path):
    harness = StreamHarness(LiveCountyTurnout, season.with_folded_text(), tmp_path)
    job = harness.deliver(
        [
            (
                9999,
                "fall ",
                "marked",
                "2026-10-05",
                "True",
                " alder co",
                None,
                None,
                "2026-10-06",
            )
        ]
    )
    assert collect_sorted_rows(
        job.current(), "election_name", "CountyName", "MailCount"
    ) == [("FALL", "ALDER", 1)]


def test_registration_mix(spark, season, tmp_path):
    job = StreamHarness(LiveRegistrationMix, season, tmp_path).in_thirds(
        season.table("voter_updates").collect()
    )
    expected_df = (
        voter_file_upsert(spark, season).groupBy(clean_district(), race_group()).count()
    )
    assert collect_sorted_rows(job.current()) == collect_sorted_rows(expected_df)


def test_repeat_return_alerts(season, ledger, tmp_path):
    job = StreamHarness(RepeatReturnAlerts, season, tmp_path).in_thirds(ledger)
    first_loads = [
        (
            voter_key,
            get_first_load_time(rows, MAIL_STATUSES),
            get_first_load_time(rows, ["On Machine"]),
        )
        for voter_key, rows in group_by_voter(ledger)
    ]
    expected = [
        (*voter_key, *load_times, max(load_times))
        for voter_key, *load_times in first_loads
        if all(load_times)
    ]
    assert expected and collect_sorted_rows(job.current()) == in_order(expected)


def test_overdue_mail(season, ledger, tmp_path):
    job = StreamHarness(OverdueMail, season, tmp_path).in_thirds(ledger)
    expected = []
    for voter_key, rows in group_by_voter(ledger):
        issued_ts = get_first_load_time(rows, ["Issued"], dated=False)
        resolved_ts = get_first_load_time(rows, [*MAIL_STATUSES, "On Machine"])
        due_ts = issued_ts and issued_ts + timedelta(days=21)
        if (
            due_ts
            and due_ts < ledger[-1].loaded_ts
            and (resolved_ts is None or resolved_ts > due_ts)
        ):
            expected.append((*voter_key, issued_ts, due_ts, resolved_ts))
    assert expected and collect_sorted_rows(job.current()) == in_order(expected)


def test_any_row_advances_event_time_past_due_time(season, tmp_path):
    harness = StreamHarness(OverdueMail, season, tmp_path)
    voter_key = {"voter_id": 1, "election_name": "fall"}
    issued_row = {**voter_key, "ballot_status": "Issued", "loaded_ts": "2026-09-01"}
    at_due_time = harness.deliver([issued_row, {"loaded_ts": "2026-09-22"}])
    assert at_due_time.current().isEmpty()
    assert collect_sorted_rows(
        harness.deliver([{"loaded_ts": "2026-09-23"}]).current(),
        "voter_id",
        "resolved_ts",
    ) == [(1, None)]
    after_return = harness.deliver(
        [
            {
                **voter_key,
                "ballot_status": "Marked",
                "receipt_ts": "2026-09-29",
                "loaded_ts": "2026-09-30",
            }
        ]
    )
    assert collect_sorted_rows(after_return.current(), "voter_id", "resolved_ts") == [
        (1, datetime(2026, 9, 30))
    ]


@pytest.mark.parametrize("forwards", [True, False])
def test_locality_activity(season, ledger, tmp_path, forwards):
    job = StreamHarness(
        LocalityActivity, season, tmp_path, in_order=forwards
    ).in_thirds(ledger if forwards else ledger[::-1])
    receipts = [
        row for row in ledger if row.election_name is not None and row.receipt_ts
    ]
    late_rows = [
        row for row in receipts if row.loaded_ts - row.receipt_ts > timedelta(days=7)
    ]
    receipt_counts = Counter()
    in_person_counts = Counter()
    for row in {row[:-1]: row for row in receipts if row not in late_rows}.values():
        for days_before in range(3):
            window_key = (
                row.election_name,
                row.locality_name,
                row.receipt_ts.date() - timedelta(days=days_before),
            )
            receipt_counts[window_key] += 1
            in_person_counts[window_key] += row.ballot_status == "On Machine"
    assert collect_sorted_rows(job.current()) == in_order(
        (*window_key, total, in_person_counts[window_key])
        for window_key, total in receipt_counts.items()
    )
    assert collect_sorted_rows(job.late_rows()) == in_order(late_rows)


def test_state_evicts_old_receipts_and_retains_future_receipts(
    season, tmp_path, caplog
):
    def make_receipt(receipt_ts, loaded_ts):
        return {
            "election_name": "fall",
            "receipt_ts": receipt_ts,
            "loaded_ts": loaded_ts,
        }

    harness = StreamHarness(LocalityActivity, season, tmp_path, period_days=1)
    harness.deliver(
        [
            make_receipt("2026-09-01", "2026-09-02"),
            make_receipt("2026-12-20", "2026-09-02"),
        ]
    )
    harness.deliver([make_receipt("2026-10-01", "2026-10-02")])
    job, stream_df = harness.land(
        [
            make_receipt("2026-09-26", "2026-10-03"),
            make_receipt("2026-12-20", "2026-10-03"),
        ]
    )
    queries = job.start(stream_df, availableNow=True)
    for query in queries:
        query.awaitTermination()
    assert collect_sorted_rows(job.current(), "receipts") == [(1,)] * 4
    assert queries[0].lastProgress.stateOperators[0].numRowsTotal == 3
    assert "out of order" not in caplog.text
    harness.deliver([make_receipt("2026-09-05", "2026-09-06")])
    assert "At least 1 rows arrived out of order" in caplog.text


@pytest.mark.parametrize(
    "kind", [LiveCountyTurnout, LiveDailyTrend, LiveRegistrationMix]
)
def test_small_batch_avoids_full_scan_of_state_and_voter_file(spark, kind, tmp_path):
    season = Season(spark, data_folder("sf0.1"))
    job = kind(season, tmp_path)
    source_df = season.table(kind.table)
    small_batch_df = spark.createDataFrame(
        source_df.filter("voter_id > 0").orderBy("voter_id").take(10), source_df.schema
    )
    job.store(source_df.join(small_batch_df, "voter_id", "left_anti"), 0)
    with track_rows_read(spark) as rows_read:
        job.store(small_batch_df, 1)
    assert (
        0 < rows_read.total < 0.1 * (source_df.count() + season.table("voters").count())
    )


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, season, ledger, tmp_path
):
    job, stream_df = StreamHarness(LiveBestBallots, season, tmp_path).land(ledger[:10])
    (query,) = job.start(stream_df, availableNow=True)
    query.awaitTermination()
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
