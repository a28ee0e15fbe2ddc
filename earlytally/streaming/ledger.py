"""Streaming jobs that ingest ledger files and maintain each voter's best ballot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlytally.functions.ballots import is_live
from earlytally.operators.best_ballot import (
    VOTER_ELECTION_KEYS,
    ballot_rank,
    unpack_ballot,
)
from earlytally.operators.counting import conditional_counts, sum_measures
from earlytally.plans.season import Season
from earlytally.sinks.batch_tables import BatchTable, KeyedTable
from earlytally.sources.ledger_files import (
    OUTCOMES,
    get_rejected_lines,
    get_valid_records,
    parse_lines,
)
from earlytally.sources.schemas import BALLOT_RECORD
from earlytally.streaming.job import StreamJob
from earlytally.workspace import cached

_LINE_COUNTS = {
    "line_count": "true",
    **{outcome: f"outcome = '{outcome}'" for outcome in OUTCOMES},
}


class LedgerFileLoad(StreamJob):
    """Parse a stream of raw lines into a typed `ledger`, a `quarantine` of rejected lines and per-file load reports."""

    table = "ledger_lines"

    def __init__(self, season: Season, out_dir: str):
        super().__init__(season, out_dir)
        self.ledger = BatchTable(season.spark, f"{out_dir}/ledger")
        self.quarantine = BatchTable(season.spark, f"{out_dir}/quarantine")
        self.reports = BatchTable(season.spark, f"{out_dir}/load_reports")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_lines(stream)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as lines:
            self.ledger.write(get_valid_records(lines), batch_id)
            self.quarantine.write(get_rejected_lines(lines), batch_id)
            latest = F.max("receipt_ts").alias("latest_receipt")
            self.reports.write(
                lines.groupBy("file_name").agg(
                    *conditional_counts(_LINE_COUNTS), latest
                ),
                batch_id,
            )

    def current(self) -> DataFrame:
        """Return each file's line counts by outcome, aggregated across micro-batches."""
        latest = F.max("latest_receipt").alias("latest_receipt")
        return (
            self.reports.read()
            .groupBy("file_name")
            .agg(*sum_measures(_LINE_COUNTS), latest)
        )


class LiveBestBallots(StreamJob):
    """Maintain the best ballot and live row count per voter and election from a stream of ledger rows.

    The state holds one ballot per voter. There is no watermark because a better-ranked row may arrive at any time.
    """

    def __init__(self, season: Season, out_dir: str):
        super().__init__(season, out_dir)
        self.best = KeyedTable(
            season.spark, f"{out_dir}/best_ballots", VOTER_ELECTION_KEYS
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        by_voter = stream.filter(
            F.isnotnull("election_name") & is_live(self.codes)
        ).groupBy(*VOTER_ELECTION_KEYS)
        best_df = by_voter.agg(
            F.min(ballot_rank(codes=self.codes)).alias("best"),
            F.count("*").alias("live_rows"),
        )
        unpacked_df = unpack_ballot(
            best_df, "best", [*VOTER_ELECTION_KEYS, "live_rows"], codes=self.codes
        )
        return unpacked_df.drop("status_priority", "method")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.best.upsert(batch_df, batch_id)

    def current(self) -> DataFrame:
        return self.best.current().select(*BALLOT_RECORD, "returned", "live_rows")
