"""Reports that are maintained incrementally from streaming input.

A better ballot or a newer voter record must retract the previous record's contribution, but a streaming aggregation
does not emit the value it replaced. Each job therefore merges its micro-batch into a state table that tracks changes,
and applies the delta to its totals. Late rows are never dropped, and each batch reads only the stored rows near its
own voter keys.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlytally.functions.voters import clean_district, race_group
from earlytally.operators import geography, trend
from earlytally.operators.counting import union_tables
from earlytally.operators.voter_changes import UPSERT, ranked_changes
from earlytally.plans.season import Season
from earlytally.sinks.ballot_tables import BestBallotTable, StoredVoters
from earlytally.sinks.batch_tables import KeyedTable, TotalsTable
from earlytally.streaming.job import StreamJob


class LiveCountyTurnout(StreamJob):
    """Maintain county turnout per election from a stream of ledger rows. The voter file and geography are static."""

    def __init__(self, season: Season, out_dir: str):
        super().__init__(season, out_dir)
        self.best = BestBallotTable(
            season.spark, f"{out_dir}/best_ballots", season.codes
        )
        self.voters = StoredVoters(season.table("voters"), f"{out_dir}/voters")
        group_keys = ["election_name", "CountyName"]
        self.totals = TotalsTable(
            season.spark, f"{out_dir}/counties", group_keys, geography.MEASURES
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.best.merge(batch_df, batch_id)
        changes = self.season.enrich(self.best.changes(after=batch_id - 1), self.voters)
        counts = geography.ballot_counts(changes, keep=["election_name", "sign"])
        self.totals.add(counts.filter("CountyName IS NOT NULL"), batch_id)

    def current(self) -> DataFrame:
        return self.totals.current().drop("rows")


class LiveDailyTrend(StreamJob):
    """Maintain the daily series for each configured election from a stream of ledger rows. The voter file is static.

    Totals are stored by actual receipt date, and the cycle start and `as_of` are applied at read time. The job can
    therefore run across midnight, and the newly completed day appears automatically.
    """

    def __init__(self, season: Season, out_dir: str, as_of: date | None = None):
        super().__init__(season, out_dir)
        self.as_of = as_of
        self.best = BestBallotTable(
            season.spark, f"{out_dir}/best_ballots", season.codes
        )
        self.voters = StoredVoters(season.table("voters"), f"{out_dir}/voters")
        self.totals = TotalsTable(
            season.spark,
            f"{out_dir}/days",
            ["election_name", "received"],
            trend.DAILY_MEASURES,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.best.merge(batch_df, batch_id)
        changes = self.season.match(
            self.best.changes(after=batch_id - 1).filter("returned"), stored=self.voters
        )
        self.totals.add(
            trend.return_counts(changes, keep=["election_name", "sign"]), batch_id
        )

    def current(self) -> DataFrame:
        daily_df = self.totals.current().join(
            self.season.table("election_cycles"), "election_name"
        )
        return trend.daily_series(
            daily_df,
            F.col("cycle_start"),
            self.as_of or date.today(),
            within=["election_name"],
        )


class LiveRegistrationMix(StreamJob):
    """Maintain voter record counts by district and race from a stream of voter file changes."""

    table = "voter_updates"
    _STARTING_BATCH = -1

    def __init__(self, season: Season, out_dir: str):
        super().__init__(season, out_dir)
        self.voters = StoredVoters(season.table("voters"), f"{out_dir}/voters")
        self.winners = KeyedTable(
            season.spark, f"{out_dir}/changes_in_force", ["voter_id"]
        )
        self.totals = TotalsTable(
            season.spark, f"{out_dir}/registration", ["district", "race"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.totals.versions.batches():
            baseline_df = self.voters.read().select(
                *_district_and_race(), F.lit(1).alias("sign")
            )
            self.totals.add(baseline_df, self._STARTING_BATCH)
        self.winners.merge(
            ranked_changes(batch_df, _district_and_race()), batch_id, {"change": "max"}
        )

        # A voter's first change supersedes their voter file records; each later change supersedes the previous one.
        first_changes = self.winners.changes.read([batch_id]).filter(
            "was_change IS NULL"
        )
        retractions = self.voters.records_of(first_changes).select(
            *_district_and_race(), F.lit(-1).alias("sign")
        )
        upserts = self.winners.signed_changes("change", after=batch_id - 1).filter(
            F.col("change.change_type") == UPSERT
        )
        self.totals.add(
            union_tables(
                [retractions, upserts.select("change.district", "change.race", "sign")]
            ),
            batch_id,
        )

    def current(self) -> DataFrame:
        return self.totals.current().withColumnRenamed("rows", "registered")


def _district_and_race() -> list[Column]:
    return [clean_district().alias("district"), race_group().alias("race")]
