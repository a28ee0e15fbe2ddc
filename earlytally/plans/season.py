"""Input tables for an election season and the derived views shared by most jobs."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from copy import copy
from dataclasses import replace
from datetime import date, timedelta
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlytally.config import CODES, Codes, Cycle
from earlytally.functions.dates import local_time
from earlytally.functions.text import normalize_text
from earlytally.operators import cohorts, elections, enrichment, geography, profiles
from earlytally.operators.best_ballot import DETAIL_COLUMNS, best_ballots
from earlytally.operators.joins import find_skewed_keys
from earlytally.plans.together import run_concurrently
from earlytally.sinks.ballot_tables import StoredVoters
from earlytally.sources.readers import (
    DatabaseSource,
    Source,
    folder_sources,
    read_source,
)

# Columns normalized when `fold_text` is set: codes, and names used as join keys or to group by county.
_NORMALIZED_COLUMNS = {
    "election_name",
    "ballot_status",
    "ongoing",
    "early_flag",
    "likely_party",
    "locality_name",
    "county_name",
}
_DEPENDENT_PROPERTIES = {
    "ballots": ("election", "cycle"),
    "election_cycles": ("cycle",),
    "voters": ("crowded_voter_ids",),
}
_TURNOUT_TABLES = {"BASE": "baseline_turnout", "EXTRA": "extra_turnout"}
# A database may round timestamps or shift them at a DST transition, so the time filter is widened by this margin.
_CLOCK_MARGIN = timedelta(hours=2)


class Season:
    """Loads input tables lazily, so a job is not affected by sources that it does not use.

    `sources` is a directory of Parquet tables or a mapping from table name to source. `election` overrides detection of
    the active election. With `fold_text`, codes and names are matched ignoring case and surrounding spaces.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: str | os.PathLike | Mapping[str, Source],
        election: str | None = None,
        codes: Codes = CODES,
        fold_text: bool = False,
    ):
        self.spark = spark
        self.sources = (
            dict(sources)
            if isinstance(sources, Mapping)
            else folder_sources(os.fspath(sources))
        )
        self.named_election = (
            election.strip(" ").upper() if fold_text and election else election
        )
        self.codes = codes.in_upper_case() if fold_text else codes
        self.fold_text = fold_text
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, data: Data, *extra_tables: str) -> Season:
        """Return `data` as a `Season`. A single-election job may pass `extra_tables` to `open` them up front."""
        season = data if isinstance(data, Season) else cls(spark, data)
        season.open(*extra_tables)
        return season

    def for_election(self, election: str) -> Season:
        return Season(self.spark, self.sources, election, self.codes, self.fold_text)

    def with_folded_text(self) -> Season:
        return Season(
            self.spark, self.sources, self.named_election, self.codes, fold_text=True
        )

    def with_table(self, name: str, df: DataFrame) -> Season:
        """Return a copy of this season with `df` as table `name`. Other loaded tables are reused."""
        season = copy(self)
        season.sources, season._tables = {**self.sources, name: df}, {
            **self._tables,
            name: self.read(df, name),
        }
        for property_name in _DEPENDENT_PROPERTIES.get(name, ()):
            vars(season).pop(property_name, None)
        return season

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if name not in self.sources:
                raise LookupError(f"No source is given for table {name!r}.")
            self._tables[name] = self.read(self.sources[name], name)
        return self._tables[name]

    def read(self, source: Source, name: str) -> DataFrame:
        """Read and validate a batch or streaming source as table `name`, normalizing text if `fold_text` is set."""
        df = read_source(self.spark, source, name)
        text_columns = (
            [column for column in df.columns if column in _NORMALIZED_COLUMNS]
            if self.fold_text
            else []
        )
        return (
            df.withColumns({column: normalize_text(column) for column in text_columns})
            if text_columns
            else df
        )

    def open(self, *names: str) -> None:
        """Run file listing and validation for the named tables concurrently with resolving the election."""
        load_tasks = [
            partial(self.table, name) for name in names if name not in self._tables
        ]
        if load_tasks:
            run_concurrently(self.spark, [lambda: self.election, *load_tasks])

    def open_for_matching(self, *names: str) -> None:
        """Load tables like `open`, while also detecting the skewed voter IDs that `match` needs."""
        load_tasks = [partial(self.table, name) for name in names]
        run_concurrently(
            self.spark,
            [lambda: self.election, lambda: self.crowded_voter_ids, *load_tasks],
        )

    @cached_property
    def election(self) -> str | None:
        """The specified election, or else the active one. If the ledger has none, there are no ballots and no cycle."""
        if self.named_election is not None:
            return self.named_election
        ballots = self.table("ballots")
        source = self.sources["ballots"]
        # Push max(receipt_ts) down to the database, then fetch only the rows near it to resolve the election in Spark.
        if isinstance(source, DatabaseSource) and (
            latest_receipt := source.greatest(self.spark, "receipt_ts")
        ):
            active_name = elections.active_election(
                ballots.filter(
                    F.col("receipt_ts") >= local_time(latest_receipt) - _CLOCK_MARGIN
                )
            )
            if active_name is not None:
                return active_name
        return elections.active_election(ballots)

    @cached_property
    def cycle(self) -> Cycle:
        self.open("election_cycles")
        return elections.cycle_settings(
            self.table("election_cycles"), elections.require_election(self.election)
        )

    @cached_property
    def crowded_voter_ids(self) -> list:
        return find_skewed_keys(self.table("voters"), "voter_id")

    def ledger(self) -> DataFrame:
        """Return the election's ledger rows. The filter is pushed down to database sources unless `fold_text` is set."""
        source = self.sources.get("ballots")
        if isinstance(source, DatabaseSource) and not self.fold_text:
            filtered_source = replace(
                source, prefilter={**source.prefilter, "election_name": self.election}
            )
            return elections.for_election(
                self.read(filtered_source, "ballots"), self.election
            )
        return elections.for_election(self.table("ballots"), self.election)

    def best_ballots(self, *detail_columns: str) -> DataFrame:
        """Return each voter's best ballot in the election, with its status, receipt time and `detail_columns`."""
        return best_ballots(self.ledger(), detail_columns, codes=self.codes)

    def prior_best_ballots(self, *detail_columns: str) -> DataFrame:
        return best_ballots(
            self.table("prior_ballots"), detail_columns, codes=self.codes
        )

    def match(
        self,
        best: DataFrame,
        extra_columns: Sequence[str] = (),
        stored: StoredVoters | None = None,
    ) -> DataFrame:
        """Join best ballots to the voter file, or a `stored` copy of it, to add party lean."""
        if stored is None:
            return enrichment.attach_voters(
                best,
                self.table("voters"),
                extra_columns,
                self.crowded_voter_ids,
                self.codes,
            )
        return enrichment.attach_voters(
            best,
            stored.records_of(best),
            extra_columns,
            stored.crowded_ids(),
            self.codes,
        )

    def enrich(self, best: DataFrame, stored: StoredVoters | None = None) -> DataFrame:
        """Add party lean, geography and `outstanding` to best ballots. `best` must include all detail columns."""
        matched_df = self.match(best, enrichment.VOTER_PLACE, stored)
        return enrichment.attach_places(
            matched_df, self.table("locality_map"), self.codes
        )

    def enriched_ballots(self) -> DataFrame:
        self.open_for_matching("locality_map")
        return self.enrich(self.best_ballots(*DETAIL_COLUMNS))

    def ballot_counts(self) -> DataFrame:
        return geography.ballot_counts(self.enriched_ballots())

    def precincts(self) -> DataFrame:
        return geography.aggregate_by_precinct(self.ballot_counts())

    def profiles(self, *columns: str) -> DataFrame:
        """Return one row per registered voter, with the requested `columns`."""
        return profiles.profiles(self.table("voters"), columns, self.codes)

    def electorate(self, *columns: str) -> DataFrame:
        """Return the voter `profiles` with `voted` and `method` columns for the election."""
        self.open("voters")
        return profiles.with_turnout(self.profiles(*columns), self.best_ballots())

    def early_voters(
        self,
        as_of: date,
        lists: Sequence[str] = ("BASE", "EXTRA"),
        best: DataFrame | None = None,
    ) -> cohorts.EarlyVoters:
        """Return early voters from both ledgers and the turnout `lists`. Pass `best` to reuse precomputed best ballots."""
        self.open(
            "voters",
            "prior_ballots",
            "election_cycles",
            *(_TURNOUT_TABLES[cohort] for cohort in lists),
        )
        return cohorts.early_voters(
            self.best_ballots("district_code") if best is None else best,
            self.prior_best_ballots("district_code"),
            {cohort: self.table(_TURNOUT_TABLES[cohort]) for cohort in lists},
            self.cycle.same_day_cutoff(as_of),
            self.codes,
        )


Data = str | os.PathLike | Mapping[str, Source] | Season
