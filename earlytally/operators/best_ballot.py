"""Deduplicate the ledger to one ballot per voter."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlytally.config import CODES, Codes
from earlytally.functions.ballots import (
    is_live,
    is_returned,
    status_priority,
    vote_method,
)
from earlytally.functions.ordering import desc_timestamp_keys, asc_nulls_last_keys

# Ballot columns other than status and receipt time, in tie-breaking order.
DETAIL_COLUMNS = ("ongoing", "district_code", "locality_name", "precinct_name")
VOTER_ELECTION_KEYS = ("election_name", "voter_id")


def ballot_rank(
    details: Sequence[str] = DETAIL_COLUMNS, codes: Codes = CODES
) -> Column:
    """Pack a ledger row into a sortable struct whose minimum is the voter's best ballot.

    Rows are ordered by most resolved status, even without a receipt time, then by latest receipt. The remaining columns
    break ties, so the result is deterministic regardless of row order or partitioning.
    """
    tie_keys = [
        field
        for name in ("ballot_status", *details)
        for field in asc_nulls_last_keys(name)
    ]
    return F.struct(
        status_priority(codes).alias("status_priority"),
        *desc_timestamp_keys("receipt_ts"),
        *tie_keys,
    )


def unpack_ballot(
    df: DataFrame,
    rank_col: str,
    keep_cols: Sequence[str],
    details: Sequence[str] = DETAIL_COLUMNS,
    codes: Codes = CODES,
) -> DataFrame:
    """Flatten the `ballot_rank` struct in `rank_col` into columns, and add `method` and `returned`."""
    fields = [
        f"{rank_col}.{name}"
        for name in ("status_priority", "ballot_status", "receipt_ts", *details)
    ]
    return df.selectExpr(*keep_cols, *fields).withColumns(
        {"method": vote_method(codes), "returned": is_returned(codes)}
    )


def best_ballot_among(
    condition: Column | None = None, details: Sequence[str] = (), codes: Codes = CODES
) -> Column:
    """Build an aggregate that selects a voter's best live row matching `condition`, with `method` and `returned`.

    Use several in one aggregation to compare views of the ledger with a single shuffle.
    """
    ballot = ballot_rank(tie_breakers(details), codes)
    classified = ballot.withField("method", vote_method(codes)).withField(
        "returned", is_returned(codes)
    )
    return F.min(
        F.when(
            is_live(codes) if condition is None else condition & is_live(codes),
            classified,
        )
    )


def tie_breakers(details: Sequence[str]) -> Sequence[str]:
    """Return the tie-breakers up to the last one in `details`. Later ones cannot affect the result and are pruned."""
    return DETAIL_COLUMNS[
        : max((DETAIL_COLUMNS.index(name) + 1 for name in details), default=0)
    ]


def best_ballots(
    ledger: DataFrame,
    details: Sequence[str] = DETAIL_COLUMNS,
    keys: Sequence[str] = ("voter_id",),
    codes: Codes = CODES,
) -> DataFrame:
    """Return the best live row per key. Null keys are grouped together, so rows without an id count as one voter."""
    tie_cols = [name for name in tie_breakers(details) if name in ledger.columns]
    best_df = (
        ledger.filter(is_live(codes))
        .groupBy(*keys)
        .agg(F.min(ballot_rank(tie_cols, codes)).alias("best"))
    )
    return unpack_ballot(best_df, "best", keys, details, codes)
