"""Configuration for source data codes, election cycles and reports."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from datetime import date, datetime, timedelta

# Default run time and as-of date for jobs, fixed so that results are reproducible;
# `refresh` and the CLI use the current time instead.
DEFAULT_RUN_TIME = datetime(2026, 10, 20, 6, 30, 45)
DEFAULT_AS_OF = DEFAULT_RUN_TIME.date()

LEANS = ("Dem", "Rep", "Unknown")

# Maps each modeled race name prefix to its reporting group. All other names map to "Other".
RACE_GROUPS = {
    "White": "White",
    "Black": "Black",
    "Hispanic": "Hispanic",
    "Asian": "API",
}
RACES = (*RACE_GROUPS.values(), "Other")
UNMATCHED = "Unmatched"

# Sentinel id that election offices report for voters whose identity is withheld.
WITHHELD_ID = 0


@dataclass(frozen=True)
class Codes:
    """Code values used to classify ballots and voters by exact match."""

    # Ballot statuses from most to least resolved. Any other non-void status ranks last.
    status_ranking: tuple[str, ...] = (
        "Marked",
        "Pre-Processed",
        "On Machine",
        "Unmarked",
    )
    void_statuses: tuple[str, ...] = ("Deleted", "Not Issued")
    mail_statuses: tuple[str, ...] = ("Marked", "Pre-Processed")
    in_person_statuses: tuple[str, ...] = ("On Machine",)
    issued_statuses: tuple[str, ...] = ("Issued",)
    problem_statuses: tuple[str, ...] = (
        "Unmarked",
        "Needs Cure",
        "Provisional",
        "Undeliverable",
        "Late",
    )
    # Party codes that determine the lean directly, and those that fall back to the support score.
    dem_parties: tuple[str, ...] = ("sd", "ld")
    rep_parties: tuple[str, ...] = ("sr", "lr")
    scored_parties: tuple[str, ...] = ("nd", "U", "I")
    score_threshold: float = 50.0
    # The string that represents a true flag in the source data.
    true_flag: str = "True"

    def in_upper_case(self) -> Codes:
        """Return a copy with uppercase codes, for sources whose text has been normalized to uppercase."""
        upper = {
            name: tuple(map(str.upper, value))
            for name, value in asdict(self).items()
            if isinstance(value, tuple)
        }
        return replace(self, true_flag=self.true_flag.upper(), **upper)


@dataclass(frozen=True)
class ReportSettings:
    """Target districts, small-cell suppression and labels for published reports."""

    # Congressional districts flagged as targets, and the minimum ballot count to publish a district-county cell.
    targets: tuple[str, ...] = ("01", "02", "05")
    min_ballots: int = 10
    default_label: str = "Early Vote Report"
    source_name: str = "warehouse / ledger"


@dataclass(frozen=True)
class Cycle:
    """One row of `election_cycles`: an election's dates and the past cycles used for comparison."""

    election_name: str
    election_day: date
    cycle_start: date
    label: str | None = None
    current_key: str | None = None
    baseline_key: str | None = None
    baseline_label: str | None = None
    extra_key: str | None = None
    extra_label: str | None = None
    sameday_key: str | None = None
    sameday_label: str | None = None
    prior_election_day: date | None = None

    @property
    def has_cohort_report(self) -> bool:
        return self.baseline_key is not None

    def days_out(self, as_of: date) -> int:
        """Return the days from the last complete day (the day before `as_of`) to the election; negative after it."""
        return (self.election_day - (as_of - timedelta(days=1))).days

    def same_day_cutoff(self, as_of: date) -> date | None:
        """Return the date in the prior cycle that was the same number of days out from its election."""
        if self.prior_election_day is None:
            return None
        return self.prior_election_day - timedelta(days=self.days_out(as_of))


CODES = Codes()
SETTINGS = ReportSettings()
