"""Daily refresh: resolve the election, compute every report and publish the dashboard's seven outputs.

The voter file is read once, the ledger is deduplicated and joined to it once, and all reports reuse those two results.
Every run overwrites every output, so an interrupted run is recovered by rerunning it. `metadata` is written after the
tables it timestamps. The cohort report runs last and its errors are isolated, so it cannot fail the refresh.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack, closing
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from earlytally.config import (
    DEFAULT_AS_OF,
    DEFAULT_RUN_TIME,
    SETTINGS,
    Cycle,
    ReportSettings,
)
from earlytally.operators import geography
from earlytally.operators.best_ballot import DETAIL_COLUMNS
from earlytally.operators.documents import SAME_DAY_FIELDS, build_run_metadata
from earlytally.operators.elections import earliest_election
from earlytally.operators.enrichment import VOTER_PLACE, attach_places
from earlytally.operators.trend import daily_series, return_counts
from earlytally.plans.reports.cohorts import build_cohort_document
from earlytally.plans.reports.contents import describe_outputs
from earlytally.plans.reports.turnout import build_district_document
from earlytally.plans.season import Data, Season
from earlytally.plans.together import run_concurrently
from earlytally.sinks.outputs import read_report, write_report
from earlytally.workspace import cached, materialize, resolve_output_dir

log = logging.getLogger(__name__)

WRITTEN = "written"
SKIPPED = "skipped"
FAILED = "failed"
_DISTRICT_COUNTS = [
    "sum(size(districts)) AS districts",
    "sum(size(array_remove(districts.Target, false))) AS targets",
]


@dataclass(frozen=True)
class Outcome:
    """The result of publishing one output. `counts` are observed during the write; `reason` explains a skip or failure."""

    output: str
    status: str = WRITTEN
    counts: Mapping[str, int] = field(default_factory=dict)
    reason: str | None = None


def refresh(
    spark: SparkSession,
    data: Data,
    out_dir: str,
    as_of: date | None = None,
    election: str | None = None,
    run_time: datetime | None = None,
    settings: ReportSettings = SETTINGS,
    on_output: Callable[[Outcome], None] | None = None,
    write: Callable[..., object] = write_report,
) -> list[Outcome]:
    """Publish all outputs to `out_dir` and return the outcome of each.

    `election` defaults to the active one, `run_time` to now and `as_of` to the run date. If the election has no
    settings, the run fails before anything is written. `on_output` is called with each outcome as soon as it is known.
    `write` takes the same arguments as `write_report`.
    """
    season = Season.of(spark, data)
    if election is not None:
        season = season.for_election(election)
    run_time = run_time or datetime.now()
    outcomes = []
    publish = partial(_publish, write, str(out_dir))
    with closing(
        _publish_all(season, publish, as_of or run_time.date(), run_time, settings)
    ) as outcome_iter:
        for outcome in outcome_iter:
            level = logging.WARNING if outcome.status == FAILED else logging.INFO
            log.log(
                level,
                "%s %s %s",
                outcome.output,
                outcome.status,
                outcome.reason or dict(outcome.counts) or "",
            )
            outcomes.append(outcome)
            if on_output:
                on_output(outcome)
    return outcomes


def _publish_all(
    season: Season,
    publish: Callable[[DataFrame, str], Outcome],
    as_of: date,
    run_time: datetime,
    settings: ReportSettings,
) -> Iterator[Outcome]:
    season.open("voters", "locality_map", "election_cycles")
    cycle = season.cycle
    with ExitStack() as stack:
        season = season.with_table(
            "voters", stack.enter_context(cached(season.table("voters")))
        )
        matched_df = stack.enter_context(
            cached(season.match(season.best_ballots(*DETAIL_COLUMNS), VOTER_PLACE))
        )
        enriched_df = attach_places(
            matched_df, season.table("locality_map"), season.codes
        )
        precincts = materialize(
            geography.aggregate_by_precinct(geography.ballot_counts(enriched_df))
        )
        geography_tasks = [
            lambda: publish(precincts.orderBy(*geography.PRECINCT_KEYS), "precincts"),
            lambda: publish(
                geography.by_county(precincts).orderBy("CountyName"), "counties"
            ),
            lambda: publish(build_district_document(precincts, settings), "cds"),
            lambda: publish(geography.aggregate_statewide(precincts), "summary"),
        ]
        yield from run_concurrently(season.spark, geography_tasks)
        yield publish(
            daily_series(return_counts(matched_df), cycle.cycle_start, as_of), "daily"
        )
        yield publish(
            build_run_metadata(season.spark, cycle, run_time, settings), "metadata"
        )

        # Deduplicate: the join repeats a ballot per matching voter record, and the cohort report counts those itself.
        best_df = matched_df.select("voter_id", "district_code", "returned").distinct()
        yield _try_cohort_report(
            cycle,
            lambda: publish(
                build_cohort_document(season, as_of, settings, best_df), "race"
            ),
        )


def _publish(
    write: Callable[..., object], out_dir: str, report: DataFrame, name: str
) -> Outcome:
    if name == "race":
        write(report, out_dir, name, SAME_DAY_FIELDS)
        return Outcome(name)
    observation = Observation()
    count_exprs = _DISTRICT_COUNTS if name == "cds" else ["count(*) AS rows"]
    write(report.observe(observation, *map(F.expr, count_exprs)), out_dir, name)
    return Outcome(name, counts=observation.get)


def _try_cohort_report(cycle: Cycle, publish: Callable[[], Outcome]) -> Outcome:
    if not cycle.has_cohort_report:
        return Outcome("race", SKIPPED, reason="the cycle has no baseline")
    try:
        return publish()
    except Exception as error:
        return Outcome("race", FAILED, reason=f"{type(error).__name__}: {error}")


def dashboard_refresh(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    run_time: datetime = DEFAULT_RUN_TIME,
    settings: ReportSettings = SETTINGS,
) -> DataFrame:
    """Refresh the active election's reports and return a summary of each written output."""
    out_dir = resolve_output_dir(spark, out_dir, "reports")
    outcomes = refresh(
        spark, data, out_dir, as_of, run_time=run_time, settings=settings
    )
    return describe_outputs(spark, out_dir, get_written_outputs(outcomes)).drop(
        "through"
    )


def named_election_refresh(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    election: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    run_time: datetime = DEFAULT_RUN_TIME,
    settings: ReportSettings = SETTINGS,
) -> DataFrame:
    """Rebuild the reports for `election` (default: the earliest configured one) and summarize every output."""
    season = Season.of(spark, data)
    if election is None:
        election = earliest_election(season.table("election_cycles"))
    out_dir = resolve_output_dir(spark, out_dir, "reports")
    outcomes = refresh(spark, season, out_dir, as_of, election, run_time, settings)
    label = read_report(spark, out_dir, "metadata", "election_label string").scalar()
    output_stats = describe_outputs(spark, out_dir, get_written_outputs(outcomes))
    summary = build_outcome_table(spark, outcomes).join(output_stats, "output", "left")
    return summary.select(
        "output", "status", "records", "returned", label.alias("election_label")
    )


def build_outcome_table(spark: SparkSession, outcomes: Iterable[Outcome]) -> DataFrame:
    status_map = F.create_map(
        *(
            F.lit(value)
            for outcome in outcomes
            for value in (outcome.output, outcome.status)
        )
    )
    return spark.range(1, numPartitions=1).select(
        F.explode(status_map).alias("output", "status")
    )


def get_written_outputs(outcomes: Iterable[Outcome]) -> list[str]:
    return [outcome.output for outcome in outcomes if outcome.status == WRITTEN]
