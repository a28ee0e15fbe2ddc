"""Publish reports for a static site, which fetches files from fixed paths and cannot list directories.

Each run first writes all outputs to its own staging directory under `data/runs`. Only after that succeeds does it
replace the `data/<output>.json` files, each with a rename. A failed refresh therefore leaves the previous files intact.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlytally.config import DEFAULT_AS_OF, DEFAULT_RUN_TIME, SETTINGS, ReportSettings
from earlytally.plans.reports.contents import OUTPUTS, describe_files
from earlytally.plans.reports.refresh import refresh, get_written_outputs
from earlytally.plans.season import Data
from earlytally.sinks import files
from earlytally.sinks.outputs import write_report
from earlytally.workspace import materialize, resolve_output_dir

log = logging.getLogger(__name__)

_FIXED_PATH = "data/%s.json"
_ARRAY_OUTPUTS = ("counties", "daily")


def static_site_publish(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    run_time: datetime = DEFAULT_RUN_TIME,
    settings: ReportSettings = SETTINGS,
    write: Callable[..., object] = write_report,
) -> DataFrame:
    """Refresh the reports at their fixed paths in the site directory and return a summary of the published files.

    `counties` and `daily` are JSON arrays of records, and the documents are single objects. `precincts` grows with the
    electorate, so its file is a manifest listing the paths of its JSON Lines part files. If the cohort report fails or
    is skipped, any previous `race` file is retained.
    """
    site = resolve_output_dir(spark, out_dir, "site")
    run_dir = f"data/runs/{as_of}-{uuid.uuid4().hex}"
    try:
        outcomes = refresh(
            spark,
            data,
            f"{site}/{run_dir}",
            as_of,
            run_time=run_time,
            settings=settings,
            write=write,
        )
    except Exception:
        log.error("Run %s failed, so the site keeps its earlier reports.", run_dir)
        raise
    contents = {
        output: _write_site_file(spark, site, f"{run_dir}/{output}", output)
        for output in get_written_outputs(outcomes)
    }
    for output, text in contents.items():
        files.write_text(spark, f"{site}/{_FIXED_PATH % output}", text)
    return describe_site(spark, site)


def describe_site(spark: SparkSession, site: str) -> DataFrame:
    """Return each output's path and current record and returned ballot counts, resolved from the fixed paths only."""
    fixed_paths = {output: f"{site}/{_FIXED_PATH % output}" for output in OUTPUTS}
    data_paths = {
        output: [path]
        for output, path in fixed_paths.items()
        if files.exists(spark, path)
    }
    if "precincts" in data_paths:
        data_paths["precincts"] = [
            f"{site}/{part}"
            for part in json.loads(files.read_text(spark, fixed_paths["precincts"]))
        ]
    path = F.format_string(_FIXED_PATH, "output").alias("path")
    return materialize(
        describe_files(spark, data_paths).select("output", path, "records", "returned")
    )


def _write_site_file(spark: SparkSession, site: str, folder: str, output: str) -> str:
    """Return the JSON text of an output's site file.

    `precincts` gets a manifest. Other outputs have at most one row per county or day, so their parts are concatenated.
    """
    part_files = sorted(
        f"{folder}/{name}"
        for name in files.list_dir(spark, f"{site}/{folder}")
        if name.startswith("part-")
    )
    if output == "precincts":
        return json.dumps(part_files)
    records = ",".join(
        line
        for part in part_files
        for line in files.read_text(spark, f"{site}/{part}").split("\n")
        if line
    )
    return f"[{records}]" if output in _ARRAY_OUTPUTS else records
