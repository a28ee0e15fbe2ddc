"""Identify the ledger's active election and look up its settings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlytally.config import Cycle
from earlytally.errors import MissingSettingsError, NoElectionError


def activity_by_election(ballots: DataFrame) -> DataFrame:
    """Return the ledger row count and latest receipt for each non-null election, regardless of ballot status."""
    return (
        ballots.filter("election_name IS NOT NULL")
        .groupBy("election_name")
        .agg(
            F.count("*").alias("ledger_rows"),
            F.max("receipt_ts").alias("latest_receipt"),
        )
    )


def active_election(df: DataFrame, receipt_col: str = "receipt_ts") -> str | None:
    """Return the election with the latest receipt, if any. Null receipts sort last; ties break by name ascending."""
    with_election = df.filter("election_name IS NOT NULL")
    latest = (
        with_election.orderBy(F.desc_nulls_last(receipt_col), "election_name")
        .select("election_name")
        .first()
    )
    return None if latest is None else latest.election_name


def require_election(election: str | None) -> str:
    if election is None:
        raise NoElectionError("The ledger names no election.")
    return election


def earliest_election(election_cycles: DataFrame) -> str:
    """Return the configured election with the earliest election day; ties break by name ascending."""
    earliest = election_cycles.orderBy("election_day", "election_name").first()
    if earliest is None:
        raise MissingSettingsError("No election has a row in election_cycles.")
    return earliest.election_name


def cycle_settings(election_cycles: DataFrame, election: str) -> Cycle:
    settings = for_election(election_cycles, election).first()
    if settings is None:
        raise MissingSettingsError(
            f"Election {election!r} has no row in election_cycles."
        )
    return Cycle(**settings.asDict())


def for_election(df: DataFrame, election: str | None) -> DataFrame:
    """Filter to one election. The name is a literal, so predicate pushdown can prune partitions and row groups."""
    return df.filter(F.col("election_name") == election)
