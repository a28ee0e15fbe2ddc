"""Change data capture (CDC) for a ledger delivered as a full daily snapshot without timestamps or row ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlytally.operators.counting import union_tables, sum_measures
from earlytally.plans.season import Data, Season
from earlytally.sinks.batch_tables import BatchTable
from earlytally.sources.schemas import BALLOT_RECORD
from earlytally.workspace import cached, resolve_output_dir

_COPY_COUNT_COLUMNS = ("copies_before", "copies_after")


def ledger_change_capture(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Ingest the ledger as the next full snapshot, log records whose copy count changed, and return the change log.

    The log is the only state: summing its deltas reconstructs the previous snapshot. A snapshot with no changes, such
    as a rerun of the latest one, is not assigned a number. Records are compared using exact, null-safe equality.
    """
    change_log = ChangeLog(
        spark, f"{resolve_output_dir(spark, out_dir, 'changes')}/ledger_changes"
    )
    change_log.take(Season.of(spark, data).table("ballots"))
    return change_log.read()


class ChangeLog:
    """A change log with one row per `snapshot_no` and changed record, holding its copy counts before and after."""

    def __init__(self, spark: SparkSession, folder: str):
        self._stored = BatchTable(spark, folder)

    def take(self, snapshot: DataFrame, snapshot_no: int | None = None) -> None:
        """Log a snapshot's changes under the next number, or the source's `snapshot_no`, which may repeat the latest."""
        prior_batches = self._stored.batches(before=snapshot_no)
        batch_id = (
            max(prior_batches, default=0) + 1 if snapshot_no is None else snapshot_no
        )
        diff_inputs = [
            snapshot.selectExpr(
                *BALLOT_RECORD, "0L AS copies_before", "1L AS copies_after"
            )
        ]
        if prior_batches:
            prior_changes = self._stored.read(prior_batches)
            diff_inputs.append(
                prior_changes.selectExpr(
                    *BALLOT_RECORD, "copies_after - copies_before AS copies_before"
                )
            )
        copy_counts = (
            union_tables(diff_inputs)
            .groupBy(*BALLOT_RECORD)
            .agg(*sum_measures(_COPY_COUNT_COLUMNS))
        )
        with cached(copy_counts.filter("copies_before != copies_after")) as changes:
            if snapshot_no is not None or not prior_batches or not changes.isEmpty():
                self._stored.write(
                    changes.select(F.lit(batch_id).alias("snapshot_no"), "*"), batch_id
                )

    def read(self) -> DataFrame:
        return self._stored.read()

    def replay(self, through: int) -> DataFrame:
        """Reconstruct snapshot `through`, returning each distinct record with its number of `copies`."""
        changes = self._stored.read(self._stored.batches(before=through + 1))
        copy_count = F.expr("sum(copies_after - copies_before) AS copies")
        return changes.groupBy(*BALLOT_RECORD).agg(copy_count).filter("copies > 0")
