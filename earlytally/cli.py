"""Command-line interface: `python -m earlytally <job> --data <folder> --out <folder>`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from earlytally.config import SETTINGS, ReportSettings
from earlytally.plans.analyses import cycles, participation, party, raking, timing
from earlytally.plans.audits import (
    accounting,
    arrivals,
    disclosure,
    offices,
    people,
    places,
)
from earlytally.plans.loads import (
    backfill,
    changes,
    ledger,
    morning,
    repair,
    snapshot,
    upkeep,
)
from earlytally.plans.models import forecast, propensity, scores, segments
from earlytally.plans.reports import (
    cohorts,
    pages,
    records,
    refresh,
    site,
    trend,
    turnout,
)
from earlytally.plans.season import Season
from earlytally.plans.sketches import estimates, screening
from earlytally.session import build_session
from earlytally.sinks.outputs import write_table
from earlytally.sources.readers import folder_sources, read_stream, parse_source
from earlytally.streaming.job import StreamJob
from earlytally.streaming.ledger import LedgerFileLoad, LiveBestBallots
from earlytally.streaming.monitors import (
    LocalityActivity,
    OverdueMail,
    RepeatReturnAlerts,
)
from earlytally.streaming.reports import (
    LiveCountyTurnout,
    LiveDailyTrend,
    LiveRegistrationMix,
)

_REPORTS = (refresh, site, turnout, trend, cohorts, pages, records)
_LOADS = (snapshot, ledger, morning, changes, upkeep, repair, backfill)
_AUDITS = (accounting, arrivals, offices, places, people, disclosure)
_ANALYSES = (participation, party, raking, cycles, timing)
_SKETCHES = (estimates, screening)
_MODELS = (propensity, scores, forecast, segments)


def _is_job(member: object) -> bool:
    """Check whether `member` is a batch job: a function that takes `spark` and `data` first and returns a DataFrame."""
    if not inspect.isfunction(member):
        return False
    signature = inspect.signature(member, eval_str=True)
    return (
        list(signature.parameters)[:2] == ["spark", "data"]
        and signature.return_annotation is DataFrame
    )


JOBS = {
    name: job
    for module in _REPORTS + _LOADS + _AUDITS + _ANALYSES + _SKETCHES + _MODELS
    for name, job in vars(module).items()
    if _is_job(job) and inspect.getmodule(job) is module
}

STREAMS: dict[str, type[StreamJob]] = {
    "stream_ledger_file_load": LedgerFileLoad,
    "stream_best_ballot": LiveBestBallots,
    "stream_county_turnout": LiveCountyTurnout,
    "stream_daily_trend": LiveDailyTrend,
    "stream_registration_mix": LiveRegistrationMix,
    "stream_locality_activity": LocalityActivity,
    "stream_repeat_return_alerts": RepeatReturnAlerts,
    "stream_overdue_mail": OverdueMail,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("earlytally").setLevel(logging.INFO)
    sources = folder_sources(options.data) if options.data else {}
    if options.sources:
        source_specs = json.loads(options.sources.read_text(encoding="utf-8"))
        sources |= {table: parse_source(spec) for table, spec in source_specs.items()}
    options.run(
        Season(
            build_session(options.master),
            sources,
            options.election,
            fold_text=options.fold_text,
        ),
        options,
    )


def _run_job(name: str, season: Season, options: argparse.Namespace) -> None:
    """Run a batch job. Jobs that accept `out_dir` write their own output; other results are saved under `name`."""
    job_kwargs = {
        "out_dir": options.out,
        "as_of": options.as_of,
        "run_time": datetime.now(),
        "election": options.election,
        "county": options.county,
        "settings": ReportSettings(
            tuple(options.targets), options.min_ballots, source_name=options.source_name
        ),
        **{
            parameter: getattr(options, parameter)
            for parameter in _get_job_options(JOBS[name])
        },
    }
    job_params = inspect.signature(JOBS[name]).parameters
    result = JOBS[name](
        season.spark,
        season,
        **{key: value for key, value in job_kwargs.items() if key in job_params},
    )
    (
        result if "out_dir" in job_params else write_table(result, options.out, name)
    ).show(truncate=40)


def _run_stream(name: str, season: Season, options: argparse.Namespace) -> None:
    job = STREAMS[name](season, options.out)
    stream = read_stream(season.spark, options.landing, job.table)
    if options.every:
        job.start(stream, processingTime=options.every)
        season.spark.streams.awaitAnyTermination()
    else:
        job.catch_up(stream)
        job.current().show(truncate=40)


def _get_job_options(job: Callable) -> dict[str, object]:
    """Return the job's parameters with string or numeric defaults, such as a search term or a threshold."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
    }
    return {
        name: default
        for name, default in defaults.items()
        if type(default) in (str, int, float)
    }


def _parser() -> argparse.ArgumentParser:
    parent = argparse.ArgumentParser(add_help=False)
    parent.add_argument(
        "--data", help="folder that holds each input table as <table>.parquet"
    )
    parent.add_argument(
        "--sources",
        type=Path,
        help="JSON file that names other sources for some or all tables",
    )
    parent.add_argument("--out", required=True, help="folder for the job's outputs")
    parent.add_argument(
        "--election", help="election to work on instead of the active one"
    )
    parent.add_argument(
        "--fold-text",
        action="store_true",
        help="match codes and names in any case and padding",
    )
    parent.add_argument("--master", help="Spark master, unless spark-submit names one")

    parser = argparse.ArgumentParser(
        prog="earlytally",
        description="Early-voting reports, audits and models on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in JOBS.items():
        command = _add_command(subparsers, name, job, parent, partial(_run_job, name))
        _add_job_options(command, job)
    for name, job in STREAMS.items():
        command = _add_command(
            subparsers, name, job, parent, partial(_run_stream, name)
        )
        command.add_argument(
            "--landing",
            required=True,
            help=f"folder in which Parquet files of {job.table} arrive",
        )
        command.add_argument(
            "--every", help="keep running, with a batch this often, such as '5 minutes'"
        )
    return parser


def _add_job_options(command: argparse.ArgumentParser, job: Callable) -> None:
    """Add only the CLI options that the job accepts."""
    job_params = inspect.signature(job).parameters
    command.set_defaults(as_of=date.today(), county=None, **asdict(SETTINGS))
    if "as_of" in job_params:
        command.add_argument(
            "--as-of",
            type=date.fromisoformat,
            help="morning to report on (default: today)",
        )
    if "county" in job_params:
        command.add_argument(
            "--county", help="the one county to search (default: each of them)"
        )
    if "settings" in job_params:
        command.add_argument(
            "--targets", nargs="*", help="codes of the target districts"
        )
        command.add_argument(
            "--min-ballots",
            type=int,
            help="smallest district and county cell to publish",
        )
        command.add_argument("--source-name", help="how the reports name their source")
    for parameter, default in _get_job_options(job).items():
        flag = "--" + parameter.replace("_", "-")
        command.add_argument(
            flag, type=type(default), default=default, help=f"default: {default}"
        )


def _add_command(
    subparsers,
    name: str,
    job: Callable,
    parent: argparse.ArgumentParser,
    handler: Callable,
) -> argparse.ArgumentParser:
    description = inspect.getdoc(job)
    command = subparsers.add_parser(
        name,
        parents=[parent],
        help=description.splitlines()[0],
        description=description,
    )
    command.set_defaults(run=handler)
    return command
