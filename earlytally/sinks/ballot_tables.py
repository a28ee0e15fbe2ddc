"""Tables that support incremental report updates: best ballots with their change log, and a voter file snapshot."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlytally.config import CODES, Codes
from earlytally.functions.ballots import is_live
from earlytally.operators.best_ballot import (
    VOTER_ELECTION_KEYS,
    ballot_rank,
    unpack_ballot,
)
from earlytally.operators.joins import find_skewed_keys
from earlytally.sinks import files, zones
from earlytally.sinks.batch_tables import BatchTable, KeyedTable
from earlytally.sources.schemas import BALLOT_RECORD

_LOAD_TS_COLUMNS = ("first_loaded_ts", "last_loaded_ts")


class BestBallotTable:
    """The best ballot per voter and election. Merging ledger rows is idempotent and order-independent."""

    def __init__(self, spark: SparkSession, folder: str, codes: Codes = CODES):
        self.codes = codes
        self.stored = KeyedTable(spark, folder, VOTER_ELECTION_KEYS)

    def merge(self, ledger_df: DataFrame, batch_id: int | None = None) -> int:
        """Merge new ledger rows as `batch_id` (the next batch by default) and return the batch ID."""
        batch_id = self.stored.changes.next_batch() if batch_id is None else batch_id
        live_df = ledger_df.filter(F.isnotnull("election_name") & is_live(self.codes))
        timestamped_df = live_df.withColumns(
            dict.fromkeys(_LOAD_TS_COLUMNS, F.col("loaded_ts"))
        )
        ranked_df = timestamped_df.withColumn("ballot", ballot_rank(codes=self.codes))
        self.stored.merge(
            ranked_df,
            batch_id,
            {"ballot": "min", "first_loaded_ts": "min", "last_loaded_ts": "max"},
        )
        return batch_id

    def current(self) -> DataFrame:
        best_df = unpack_ballot(
            self.stored.current(),
            "ballot",
            [*VOTER_ELECTION_KEYS, *_LOAD_TS_COLUMNS],
            codes=self.codes,
        )
        return best_df.select(*BALLOT_RECORD, *_LOAD_TS_COLUMNS)

    def changes(self, after: int | None) -> DataFrame:
        """Return the changes since batch `after`: new best ballots with `sign` 1 and replaced ones with -1."""
        changes_df = self.stored.signed_changes("ballot", after)
        return unpack_ballot(
            changes_df, "ballot", [*VOTER_ELECTION_KEYS, "sign"], codes=self.codes
        )


class StoredVoters:
    """A snapshot of the voter file, taken when a report first reads it and clustered by voter ID.

    This ensures a ballot is retracted from the same group it was counted in, and lets small batches skip most of
    the file.
    """

    def __init__(self, voters: DataFrame, folder: str):
        self._voters = voters
        self._copy = BatchTable(voters.sparkSession, folder, zones.SMALL_PAGE_OPTIONS)

    def read(self) -> DataFrame:
        if not self._copy.batches():
            self._copy.write(zones.sort_by_zone(self._voters, ["voter_id"]), 0)
        return self._copy.read([0])

    def crowded_ids(self) -> list:
        """Return the skewed voter IDs, computed once with `find_skewed_keys` and cached alongside the snapshot."""
        spark = self._copy.spark
        cache_path = f"{self._copy.folder}/_crowded_ids.json"
        if not files.exists(spark, cache_path):
            files.write_text(
                spark, cache_path, json.dumps(find_skewed_keys(self.read(), "voter_id"))
            )
        return json.loads(files.read_text(spark, cache_path))

    def records_of(self, df: DataFrame) -> DataFrame:
        return zones.prune_by_zone(self.read(), df, ["voter_id"]).join(
            df.select("voter_id"), "voter_id", "left_semi"
        )
