"""Streaming alerts and office activity metrics over ledger rows that arrive in load order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from earlytally.functions.ballots import has_status, is_returned
from earlytally.functions.dates import receipt_date
from earlytally.functions.voters import has_valid_voter_id
from earlytally.operators.best_ballot import VOTER_ELECTION_KEYS
from earlytally.operators.counting import union_tables
from earlytally.plans.season import Season
from earlytally.sinks.batch_tables import BatchTable, KeyedTable, TotalsTable
from earlytally.sources.schemas import BALLOT_RECORD, SCHEMAS, to_ddl
from earlytally.streaming.job import StreamJob
from earlytally.workspace import cached


class RepeatReturnAlerts(StreamJob):
    """Emit one alert per voter with both a mail and an in-person return, which best-ballot selection would hide."""

    def __init__(self, season: Season, out_dir: str):
        super().__init__(season, out_dir)
        self.alerts = KeyedTable(season.spark, f"{out_dir}/alerts", VOTER_ELECTION_KEYS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            stream.filter(
                F.isnotnull("election_name")
                & has_valid_voter_id()
                & is_returned(self.codes)
            )
            .groupBy(*VOTER_ELECTION_KEYS)
            .agg(
                _first_loaded_ts(has_status(self.codes.mail_statuses)).alias(
                    "mail_loaded_ts"
                ),
                _first_loaded_ts(has_status(self.codes.in_person_statuses)).alias(
                    "in_person_loaded_ts"
                ),
            )
            .dropna()
            .withColumn("alert_ts", F.greatest("mail_loaded_ts", "in_person_loaded_ts"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as voters:
            existing_alerts = self.alerts.versions_of(
                voters, before=batch_id
            ) or voters.limit(0)
            self.alerts.upsert(
                voters.join(existing_alerts, list(VOTER_ELECTION_KEYS), "left_anti"),
                batch_id,
            )

    def current(self) -> DataFrame:
        return self.alerts.current()


class OverdueMail(StreamJob):
    """Flag mail ballots with no recorded return `days` after issue, and record when they are eventually returned.

    The clock tracks event time: the maximum load timestamp seen on any row. Each micro-batch checks its updated voters
    and the issued ballots that became due as the clock advanced, so a voter can be flagged without a new row.
    """

    def __init__(self, season: Season, out_dir: str, days: int = 21):
        super().__init__(season, out_dir)
        self.days = days
        self.clock = BatchTable(season.spark, f"{out_dir}/clock")
        self.issues = KeyedTable(season.spark, f"{out_dir}/issues", VOTER_ELECTION_KEYS)
        self.flags = KeyedTable(season.spark, f"{out_dir}/flags", VOTER_ELECTION_KEYS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        voters = stream.groupBy(*VOTER_ELECTION_KEYS).agg(
            _first_loaded_ts(has_status(self.codes.issued_statuses)).alias("issued_ts"),
            _first_loaded_ts(is_returned(self.codes)).alias("resolved_ts"),
            F.max("loaded_ts").alias("now"),
        )
        due_expr = f"issued_ts + INTERVAL {self.days} DAYS AS due_ts"
        return voters.selectExpr(
            *VOTER_ELECTION_KEYS, "issued_ts", due_expr, "resolved_ts", "now"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        prev_clock = [
            self.clock.read([prev_id])
            for prev_id in self.clock.batches(before=batch_id)[-1:]
        ]
        with cached(batch_df) as voters:
            issued_df = voters.filter(has_valid_voter_id()).dropna(
                subset=["election_name", "issued_ts"]
            )
            self.issues.upsert(issued_df.drop("now"), batch_id)
            self.clock.write(
                union_tables([voters.select("now"), *prev_clock]).agg(
                    F.max("now").alias("now")
                ),
                batch_id,
            )

        due_ts = F.col("due_ts")
        not_due_before = due_ts >= prev_clock[0].scalar() if prev_clock else F.lit(True)
        due_df = self.issues.changed_or(batch_id, not_due_before).filter(
            due_ts < self.clock.read([batch_id]).scalar()
        )
        self.flags.upsert(
            due_df.filter("resolved_ts IS NULL OR resolved_ts > due_ts"), batch_id
        )

    def current(self) -> DataFrame:
        return self.flags.current()


class LocalityActivity(StreamJob):
    """Count each office's receipts in sliding windows of whole days, deduplicating resent rows.

    Rows loaded more than `late_days` after receipt are routed to the `late_rows` table instead. Once the load time is
    that far past a day, its receipts can no longer reach the aggregation, so the watermark can evict their state.

    This only holds when loads arrive `in_order`. For a backfill or other out-of-order feed, disable it from the first
    run: state is then retained for every receipt, and the counts do not depend on arrival order.
    """

    def __init__(
        self,
        season: Season,
        out_dir: str,
        period_days: int = 3,
        late_days: int = 7,
        in_order: bool = True,
    ):
        super().__init__(season, out_dir)
        self.period_days = period_days
        self.late_days = late_days
        self.in_order = in_order
        group_keys = ["election_name", "locality_name", "period_start"]
        self.totals = TotalsTable(
            season.spark, f"{out_dir}/activity", group_keys, ["in_person"]
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        receipts = stream.filter("election_name IS NOT NULL AND receipt_ts IS NOT NULL")
        is_late = F.expr(f"loaded_ts > receipt_ts + INTERVAL {self.late_days} DAYS")
        late_writer = (
            receipts.filter(is_late)
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/late_rows")
        )
        return {**super().writers(receipts.filter(~is_late)), "late_rows": late_writer}

    def prepare(self, stream: DataFrame) -> DataFrame:
        df = stream.withColumn(
            "receipt_day",
            F.timestamp_seconds(F.unix_date(receipt_date()).cast("long") * 86_400),
        )
        if self.in_order:
            # Future-dated receipts are counted, but must not advance the watermark past rows that have yet to arrive.
            is_past_receipt = F.col("receipt_ts") <= F.col("loaded_ts")
            watermarked_df = df.filter(is_past_receipt).withWatermark(
                "receipt_day", f"{self.late_days + 1} days"
            )
            df = watermarked_df.union(df.filter(~is_past_receipt))
        # Unlike dropDuplicates, an aggregation deduplicates before the shuffle. In a stream, current_timestamp() is the
        # micro-batch timestamp, even on replay, so a receipt is new as long as it has appeared in only one batch.
        return (
            df.withColumn("batch_time", F.current_timestamp())
            .groupBy(*BALLOT_RECORD, "receipt_day")
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
            .filter("is_new")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        window_starts = F.sequence(
            F.date_sub(receipt_date(), self.period_days - 1), receipt_date()
        )
        in_person = F.when(has_status(self.codes.in_person_statuses), 1).otherwise(0)
        windowed_df = batch_df.withColumn("period_start", F.explode(window_starts))
        self.totals.add(
            windowed_df.withColumns({"in_person": in_person, "sign": F.lit(1)}),
            batch_id,
        )

    def current(self) -> DataFrame:
        return self.totals.current().selectExpr(
            *self.totals.keys, "rows AS receipts", "in_person"
        )

    def late_rows(self) -> DataFrame:
        return self.season.spark.read.schema(to_ddl(SCHEMAS["ballots"])).parquet(
            f"{self.folder}/late_rows"
        )


def _first_loaded_ts(condition: Column) -> Column:
    return F.min(F.when(condition, F.col("loaded_ts")))
