"""Base class for streaming jobs, managing their table and checkpoint folder and their query lifecycle."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from earlytally.plans.season import Season
from earlytally.session import default_settings

log = logging.getLogger(__name__)

# Most jobs keep per-voter state for a whole season, so store it on executor disk rather than on the JVM heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A job that incrementally updates tables from a stream. `season` supplies the codes and any static tables.

    It can be stopped at any time and restarted on the same folder. Spark replays the unfinished micro-batch with the
    same batch ID and `store` overwrites that batch in each table, so no rows are lost or double-counted.
    """

    # Name of the input table being streamed.
    table = "ballots"

    def __init__(self, season: Season, folder: str):
        self.season = season
        self.codes = season.codes
        self.folder = str(folder)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations emit the keys updated in each micro-batch."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the output of `prepare`."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "main": self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
        }

    def start(self, stream_df: DataFrame, **trigger: object) -> list[StreamingQuery]:
        """Start the job's queries with a trigger such as `processingTime="5 minutes"`.

        State is stored in RocksDB unless the session configures another state store provider.
        """
        with default_settings(self.season.spark, _ROCKSDB_STATE_CONF):
            return [
                writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
                .trigger(**trigger)
                .start()
                for name, writer in self.writers(
                    self.season.read(stream_df, self.table)
                ).items()
            ]

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop. Log a warning if a watermark dropped late rows."""
        queries = self.start(stream_df, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        state_operators = (
            op
            for query in queries
            for progress in query.recentProgress
            for op in progress.stateOperators
        )
        if dropped_count := sum(op.numRowsDroppedByWatermark for op in state_operators):
            log.warning(
                "At least %d rows arrived out of order and are not counted in %s.",
                dropped_count,
                self.folder,
            )
