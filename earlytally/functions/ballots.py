"""Column expressions that classify ballots in the ledger."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from earlytally.config import CODES, Codes
from earlytally.functions.literals import one_of, quoted


def has_status(statuses: tuple[str, ...]) -> Column:
    return F.expr(one_of("ballot_status", statuses))


def is_live(codes: Codes = CODES) -> Column:
    """True if the ballot status is neither null nor void."""
    is_void = one_of("ballot_status", codes.void_statuses)
    return F.expr(f"ballot_status IS NOT NULL AND NOT {is_void}")


def status_priority(codes: Codes = CODES) -> Column:
    """Return the status rank, starting at 1 for the most resolved. Unranked statuses tie for last."""
    branches = [
        f"WHEN {quoted(status)} THEN {rank}"
        for rank, status in enumerate(codes.status_ranking, start=1)
    ]
    return F.expr(
        f"CASE ballot_status {' '.join(branches)} ELSE {len(branches) + 1} END"
    )


def vote_method(codes: Codes = CODES) -> Column:
    """Return 'InPerson' or 'Mail' for a cast ballot, with or without a receipt timestamp; otherwise null."""
    in_person = one_of("ballot_status", codes.in_person_statuses)
    by_mail = one_of("ballot_status", codes.mail_statuses)
    return F.expr(
        f"CASE WHEN {in_person} THEN 'InPerson' WHEN {by_mail} THEN 'Mail' END"
    )


def is_returned(codes: Codes = CODES) -> Column:
    """True if the ballot was cast and has a receipt timestamp. Never null."""
    is_cast = one_of("ballot_status", codes.mail_statuses + codes.in_person_statuses)
    return F.expr(f"receipt_ts IS NOT NULL AND ballot_status IS NOT NULL AND {is_cast}")


def is_outstanding(codes: Codes = CODES) -> Column:
    """True if the voter is on the permanent mail list and no ballot was received, regardless of status. Never null."""
    return F.expr(f"receipt_ts IS NULL AND ongoing <=> {quoted(codes.true_flag)}")


def voted_early(codes: Codes = CODES) -> Column:
    """True if the turnout list flags an early vote. Matches by prefix, as trailing newlines are common. Never null."""
    return F.expr(
        f"early_flag IS NOT NULL AND startswith(early_flag, {quoted(codes.true_flag)})"
    )
