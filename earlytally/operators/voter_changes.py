"""Change data capture (CDC) for the voter file, handling late, duplicate and out-of-order changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlytally.operators.counting import union_tables
from earlytally.sources.schemas import VOTER_RECORD

UPSERT, DELETE = "upsert", "delete"
_ATTRIBUTES = tuple(name for name in VOTER_RECORD if name != "voter_id")


def rejection_reason() -> Column:
    """Return the reason a change is rejected, or null if it is valid."""
    is_valid_type = F.coalesce(F.col("change_type").isin(UPSERT, DELETE), F.lit(False))
    return F.when(F.isnull("voter_id"), "no_voter_id").when(
        ~is_valid_type, "unknown_change_type"
    )


def ranked_changes(
    updates: DataFrame, payload: Sequence[Column | str] = _ATTRIBUTES
) -> DataFrame:
    """Return valid updates as `voter_id` and a sortable `change` struct containing `payload`.

    The maximum struct per voter is the effective change: the latest by timestamp, then by delivery order.
    """
    change = F.struct("changed_ts", "change_id", "change_type", *payload)
    return updates.filter(F.isnull(rejection_reason())).select(
        "voter_id", change.alias("change")
    )


def apply_changes(voters: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to the voter file. Each change replaces or removes all of that voter's records."""
    unchanged = voters.join(latest_changes, "voter_id", "left_anti")
    upserts = latest_changes.select("voter_id", "change.*").filter(
        F.col("change_type") == UPSERT
    )
    return union_tables([unchanged, upserts.select(*VOTER_RECORD, "change_id")])
