"""Incremental updates and upserts that keep stored tables current without a full recompute."""

import json
from datetime import date
from functools import cached_property
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlytally.config import DEFAULT_AS_OF
from earlytally.functions.dates import loaded_since, local_time
from earlytally.operators import geography, voter_changes
from earlytally.operators.counting import checksum, union_tables
from earlytally.operators.elections import active_election, for_election
from earlytally.plans.season import Data, Season
from earlytally.sinks import files
from earlytally.sinks.ballot_tables import BestBallotTable, StoredVoters
from earlytally.sinks.batch_tables import BatchTable, KeyedTable, TotalsTable
from earlytally.sinks.outputs import merge_table, write_table
from earlytally.workspace import resolve_output_dir, materialize_as_table


def best_ballot_upsert(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Upsert the given ledger rows, such as one daily load, into the stored best-ballot table and return it.

    Earlier loads are not reread. The merge is idempotent and independent of load order.
    """
    season = Season.of(spark, data)
    table = BestBallotTable(
        spark,
        f"{resolve_output_dir(spark, out_dir, 'ballots')}/best_ballots",
        season.codes,
    )
    table.merge(season.table("ballots"))
    return table.current()


class StoredPrecinctReport:
    """An election's precinct table, updated incrementally from new ledger rows.

    A superseded ballot is retracted using the stored voter records it was originally counted with. If the voter file
    or locality map changes, the table is recomputed from the stored ballots. Each election has a separate report.
    """

    def __init__(self, season: Season, folder: str):
        self.season = season
        self.folder = f"{folder}/election-{_digest(season.election)}"
        self.best = BestBallotTable(
            season.spark, f"{self.folder}/best_ballots", season.codes
        )
        self._note = f"{self.folder}/_progress.json"
        has_checkpoint = files.exists(season.spark, self._note)
        self._progress = (
            json.loads(files.read_text(season.spark, self._note))
            if has_checkpoint
            else {}
        )

    def exists(self) -> bool:
        return bool(self._progress)

    def unseen(self, ledger: DataFrame) -> DataFrame:
        """Return rows loaded at or after the high-water mark. The overlap is safe because updates are idempotent."""
        return ledger.filter(loaded_since(self._progress.get("last_load")))

    def apply(self, ledger_rows: DataFrame) -> None:
        """Apply new ledger rows and complete any interrupted update."""
        batch_id = self.best.merge(for_election(ledger_rows, self.season.election))
        totals = self._totals(self._basis)
        voters = StoredVoters(
            self.season.table("voters"), f"{self.folder}/basis-{self._basis}/voters"
        )
        changes = self.best.changes(after=totals.versions.last_batch())
        totals.add(
            geography.ballot_counts(self.season.enrich(changes, voters), keep=["sign"]),
            batch_id,
        )

        max_loaded_ts = F.greatest(
            F.max("last_loaded_ts"), local_time(self._progress.get("last_load"))
        )
        high_water_mark = (
            self.best.stored.changes.read([batch_id])
            .agg(max_loaded_ts.cast("string"))
            .first()[0]
        )
        self._progress = {
            "basis": self._basis,
            "batch": batch_id,
            "last_load": high_water_mark,
        }
        files.write_text(self.season.spark, self._note, json.dumps(self._progress))

    def current(self) -> DataFrame:
        """Return the table as of the last committed update. The result remains readable after later updates."""
        return (
            self._totals(self._progress["basis"])
            .current(before=self._progress["batch"] + 1)
            .drop("rows")
        )

    def _totals(self, basis: str) -> TotalsTable:
        folder = f"{self.folder}/basis-{basis}/precincts"
        return TotalsTable(
            self.season.spark, folder, geography.PRECINCT_KEYS, geography.MEASURES
        )

    @cached_property
    def _basis(self) -> str:
        """A fingerprint of the reference data and codes that determine where a ballot is counted."""
        reference_tables = self.season.table("voters").drop(
            "district_code", "race_name"
        ), self.season.table("locality_map")
        checksums = union_tables(
            table.agg(checksum(table.columns).alias("checksum"))
            for table in reference_tables
        )
        return _digest(
            ([row.checksum for row in checksums.collect()], self.season.codes)
        )


def incremental_precinct_refresh(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Apply unprocessed loads to the stored precinct report and return the changed rows.

    If `out_dir` has no report yet, one is bootstrapped from the loads before `as_of`. Voter file changes are also
    applied.
    """
    season = Season.of(spark, data)
    out_dir = resolve_output_dir(spark, out_dir, "precincts")
    if season.named_election is None:
        season = season.for_election(
            _update_active_election(season.table("ballots"), f"{out_dir}/elections")
        )
    report = StoredPrecinctReport(season, out_dir)
    if not report.exists():
        report.apply(
            season.ledger().filter(F.col("loaded_ts") < local_time(as_of.isoformat()))
        )
    before = report.current()
    report.apply(report.unseen(season.ledger()))
    return _diff_precinct_rows(before=before, after=report.current())


def _update_active_election(ballots: DataFrame, folder: str) -> str | None:
    """Update each election's stored latest receipt time from new loads and return the active election."""
    activity_table = BatchTable(ballots.sparkSession, folder)
    batch_id = activity_table.next_batch()
    previous_state = [activity_table.read([batch_id - 1])] if batch_id else []
    high_water_mark = (
        previous_state[0].selectExpr("string(max(loaded_ts))").first()[0]
        if previous_state
        else None
    )
    max_timestamps = (
        F.max(column).alias(column) for column in ("receipt_ts", "loaded_ts")
    )
    activity_table.write(
        union_tables([ballots.filter(loaded_since(high_water_mark)), *previous_state])
        .groupBy("election_name")
        .agg(*max_timestamps),
        batch_id,
    )
    return active_election(activity_table.read([batch_id]))


def _diff_precinct_rows(**versions: DataFrame) -> DataFrame:
    """Return the precinct rows that were added, removed or changed, with their `before` and `after` counts."""
    counts = F.struct(*geography.MEASURES)
    rows = union_tables(
        table.select(*geography.PRECINCT_KEYS, counts.alias(version))
        for version, table in versions.items()
    )
    comparison = rows.groupBy(*geography.PRECINCT_KEYS).agg(
        *(F.max(version).alias(version) for version in versions)
    )
    return comparison.filter("before IS DISTINCT FROM after").selectExpr(
        *geography.PRECINCT_KEYS,
        "CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'changed' END AS change",
        *(
            f"coalesce({version}.VotedCount, 0) AS voted_{version}"
            for version in versions
        ),
        *(f"coalesce({version}.OutCount, 0) AS out_{version}" for version in versions),
    )


def _digest(value: object) -> str:
    return sha256(str(value).encode()).hexdigest()


def voter_file_upsert(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Apply pending changes to the voter file, writing the result to `voters` and rejected changes to `quarantine`.

    Each voter's latest change, including deletes, is persisted in `out_dir` across runs. This makes the upsert
    idempotent and prevents a late-arriving change from overwriting a newer one, even in a later run. The quarantine
    accumulates rejected changes from all runs.
    """
    season = Season.of(spark, data)
    out_dir = resolve_output_dir(spark, out_dir, "voters")
    voters = season.table("voters")
    updates = season.table("voter_updates")
    latest_changes = KeyedTable(spark, f"{out_dir}/changes_in_force", ["voter_id"])
    latest_changes.merge(
        voter_changes.ranked_changes(updates),
        latest_changes.changes.next_batch(),
        {"change": "max"},
    )
    rejected_updates = updates.withColumn(
        "reason", voter_changes.rejection_reason()
    ).filter("reason IS NOT NULL")
    merge_table(rejected_updates, out_dir, "quarantine", "change_id")
    # Joining materialized tables lets adaptive query execution (AQE) split partitions with skewed voter ids.
    return write_table(
        voter_changes.apply_changes(
            voters, materialize_as_table(latest_changes.current())
        ),
        out_dir,
        "voters",
    )
