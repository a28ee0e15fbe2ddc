"""Test the published reports against hand-calculated results, and check how failed runs affect them."""

import json
import logging
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from earlytally import ReportSettings, refresh
from earlytally.errors import MissingSettingsError, SchemaError
from earlytally.plans.reports.cohorts import cohort_comparison, cohort_document
from earlytally.plans.reports.contents import OUTPUTS
from earlytally.plans.reports.pages import (
    county_drilldown,
    read_county_page,
    name_search,
)
from earlytally.plans.reports.turnout import district_document
from earlytally.plans.season import Season
from earlytally.plans.statements import load_statement
from earlytally.sinks.outputs import write_report
from earlytally.sources.readers import folder_sources
from tests.support import fail_on_read, in_order, collect_sorted_rows, track_rows_read

TODAY = datetime(2026, 10, 20, 6, 30, 45)
YESTERDAY = datetime(2026, 10, 19, 6, 30)
SETTINGS = ReportSettings(min_ballots=3)


def read_published_outputs(folder: Path) -> dict[str, list[dict]]:
    def read_records(output_dir: Path) -> list[dict]:
        return [
            json.loads(line)
            for part in sorted(output_dir.glob("part-*"))
            for line in part.read_bytes().splitlines()
        ]

    return {
        output_dir.name: read_records(output_dir) for output_dir in folder.glob("[!_]*")
    }


def fields(records: list[dict], *field_names: str) -> list[tuple]:
    return [tuple(record[name] for name in field_names) for record in records]


@pytest.fixture(scope="module")
def run(spark, worked, tmp_path_factory):
    folder = tmp_path_factory.mktemp("reports")
    return refresh(
        spark, worked, folder, run_time=TODAY, settings=SETTINGS
    ), read_published_outputs(folder)


@pytest.fixture(scope="module")
def reports(run):
    return run[1]


def test_every_output_is_written_and_counted(run):
    outcomes, reports = run
    assert [(outcome.output, outcome.status) for outcome in outcomes] == [
        (name, "written") for name in OUTPUTS
    ]
    assert sorted(reports) == sorted(OUTPUTS)
    assert {
        outcome.output: outcome.counts for outcome in outcomes if outcome.counts
    } == {
        "precincts": {"rows": 8},
        "counties": {"rows": 3},
        "cds": {"districts": 4, "targets": 2},
        "summary": {"rows": 1},
        "daily": {"rows": 3},
        "metadata": {"rows": 1},
    }


def test_summary(reports):
    assert list(reports["summary"][0].items()) == [
        ("TotalMatchedVoters", 9),
        ("DemVotedCount", 2),
        ("RepVotedCount", 2),
        ("UnknownVotedCount", 3),
        ("InPersonCount", 3),
        ("MailCount", 5),
        ("InPersonDem", 0),
        ("InPersonRep", 2),
        ("MailDem", 3),
        ("MailRep", 0),
        ("DemOutCount", 1),
        ("RepOutCount", 1),
        ("UnknownOutCount", 1),
        ("VotedCount", 7),
        ("OutCount", 3),
        ("CountyCount", 3),
        ("PrecinctCount", 8),
    ]


def test_precincts_are_sorted_and_keep_null_fields(reports):
    assert fields(reports["precincts"], "CountyName", "PrecinctName", "CD") == [
        (None, "r1", None),
        ("Alder", "A1", "01"),
        ("Alder", "A2", "01"),
        ("Alder", "r9", "01"),
        ("Birch", "B1", "02"),
        ("Birch", "B1", "2"),
        ("Birch", "B2", "02"),
        ("Cedar", "C1", "03"),
    ]


def test_county_report_excludes_null_county(reports):
    counties = fields(reports["counties"], "CountyName", "VotedCount", "OutCount")
    assert counties == [("Alder", 4, 1), ("Birch", 2, 2), ("Cedar", 0, 0)]


def test_district_document(reports):
    (document,) = reports["cds"]
    assert list(document) == ["targets", "min_ballots", "districts", "by_county"]
    assert (document["targets"], document["min_ballots"]) == (["01", "02", "05"], 3)
    assert fields(
        document["districts"], "CD", "VotedCount", "OutCount", "CountyCount", "Target"
    ) == [
        ("01", 4, 1, 1, True),
        ("02", 1, 2, 1, True),
        ("03", 0, 0, 0, False),
        ("2", 1, 0, 1, False),
    ]
    assert fields(document["by_county"], "CD", "CountyName") == [
        ("01", "Alder"),
        ("02", "Birch"),
    ]


def test_small_cell_is_suppressed_even_in_target_district(spark, worked):
    document = district_document(
        spark, worked, settings=ReportSettings(min_ballots=4)
    ).first()
    assert [(cell.CD, cell.CountyName) for cell in document.by_county] == [
        ("01", "Alder")
    ]


def test_daily_series(reports):
    assert fields(
        reports["daily"], "ReturnDate", "DayOfWeek", "TotalReturned", "CumTotalReturned"
    ) == [
        ("2026-09-18", "Friday", 2, 2),
        ("2026-09-21", "Monday", 3, 5),
        ("2026-10-19", "Monday", 1, 6),
    ]


def test_metadata(reports):
    assert reports["metadata"] == [
        {
            "last_updated": "2026-10-20 06:30",
            "source": "warehouse / ledger",
            "election_name": "fall",
            "election_label": "Fall 2026",
            "election_day": "2026-11-03",
            "cycle_start": "2026-09-18",
        }
    ]


def test_cohort_document(reports):
    (document,) = reports["race"]
    cycles = document["cycles"]
    assert fields([document], "current", "baseline", "statewide_extra", "sameday") == [
        ("F26", "F22", "F24", "F25")
    ]
    assert list(cycles["REG"]["statewide"]) == [
        "White",
        "Black",
        "Hispanic",
        "API",
        "Other",
        "Unmatched",
    ]
    assert [
        (key, list(cycle["statewide"].values()), list(cycle["districts"]))
        for key, cycle in cycles.items()
    ] == [
        ("F26", [1, 1, 1, 1, 1, 2], ["01", "02"]),
        ("F22", [2, 1, 0, 0, 0, 1], ["01"]),
        ("F24", [1, 0, 0, 0, 1, 1], []),
        ("F25", [1, 0, 0, 0, 0, 1], ["01", "02"]),
        ("REG", [5, 2, 1, 1, 2, 0], ["01", "02", "03"]),
    ]
    assert (cycles["F25"]["through"], cycles["F25"]["days_out"]) == ("2025-10-20", 15)
    assert list(cycles["F26"]) == ["label", "statewide", "districts"]


def test_cohort_source_read_failure_does_not_affect_other_outputs(
    spark, worked, reports, tmp_path, caplog
):
    refresh(spark, worked, tmp_path, run_time=YESTERDAY, settings=SETTINGS)
    previous_outputs = read_published_outputs(tmp_path)
    sources = folder_sources(worked)
    sources["prior_ballots"] = fail_on_read(
        spark.read.parquet(sources["prior_ballots"])
    )
    with caplog.at_level(logging.WARNING, "earlytally"):
        outcomes = refresh(spark, sources, tmp_path, run_time=TODAY, settings=SETTINGS)
    assert [outcome.status for outcome in outcomes] == ["written"] * 6 + ["failed"]
    assert "race failed" in caplog.text
    assert previous_outputs["race"] != reports["race"]
    assert read_published_outputs(tmp_path) == {
        **reports,
        "race": previous_outputs["race"],
    }


def test_cycle_without_baseline_skips_cohort_report(spark, worked, reports, tmp_path):
    cohort_document(spark, worked, tmp_path)
    outcomes = refresh(
        spark, worked, tmp_path, as_of=date(2026, 10, 20), election="spring"
    )
    assert outcomes[-1].status == "skipped"
    assert read_published_outputs(tmp_path)["race"] == reports["race"]
    (metadata,) = read_published_outputs(tmp_path)["metadata"]
    assert (metadata["election_name"], metadata["election_label"]) == (
        "spring",
        "Early Vote Report",
    )
    assert cohort_comparison(spark, Season(spark, worked, "spring")).isEmpty()


def test_rerun_recovers_from_interrupted_refresh(spark, worked, reports, tmp_path):
    def interrupt_run(outcome):
        raise InterruptedError(outcome.output)

    refresh(spark, worked, tmp_path, run_time=YESTERDAY, election="spring")
    with pytest.raises(InterruptedError):
        refresh(
            spark,
            worked,
            tmp_path,
            run_time=TODAY,
            settings=SETTINGS,
            on_output=interrupt_run,
        )
    partial_outputs = read_published_outputs(tmp_path)
    assert (
        partial_outputs["precincts"] == reports["precincts"]
        and partial_outputs["daily"] != reports["daily"]
    )
    refresh(spark, worked, tmp_path, run_time=TODAY, settings=SETTINGS)
    assert read_published_outputs(tmp_path) == reports


def test_nothing_is_written_on_missing_settings_or_schema_error(
    spark, worked, tmp_path
):
    with pytest.raises(MissingSettingsError):
        refresh(spark, worked, tmp_path, election="unheard of")
    sources = folder_sources(worked)
    sources["locality_map"] = spark.read.parquet(sources["locality_map"]).drop(
        "county_name"
    )
    with pytest.raises(SchemaError):
        refresh(spark, sources, tmp_path)
    assert read_published_outputs(tmp_path) == {}


def test_report_with_voter_ids_is_rejected(spark, tmp_path):
    nested_df = spark.range(1).selectExpr(
        "map('first', array(named_struct('voter_id', id))) AS people"
    )
    with pytest.raises(ValueError, match="voter_id"):
        write_report(nested_df, tmp_path, "leak")


def test_county_page_is_read_from_its_own_partition(spark, dirty, tmp_path):
    pages_df = county_drilldown(spark, dirty, tmp_path)
    for county in ("Alder", "ALDER", "", "a/b=c"):
        page_df = read_county_page(spark, tmp_path, county)
        assert page_df.first().is_total
        assert collect_sorted_rows(page_df) == collect_sorted_rows(
            pages_df.filter(F.col("CountyName") == county)
        )
    assert (
        len(list((tmp_path / "county_pages").glob("county_key=*")))
        == pages_df.filter("is_total").count()
    )


def test_search_text_is_literal_and_ignores_case(spark, worked):
    assert collect_sorted_rows(
        name_search(spark, worked, "IRC"), "level", "CountyName"
    ) == [("county", "Birch")]
    assert name_search(spark, worked, "%").isEmpty()


def test_missing_cycle_label_is_published_as_null(spark, worked, tmp_path):
    season = Season(spark, worked)
    unlabelled_df = season.table("election_cycles").withColumn(
        "label", F.lit(None).cast("string")
    )
    cohort_document(
        spark, season.with_table("election_cycles", unlabelled_df), tmp_path
    )
    current_cycle = read_published_outputs(tmp_path)["race"][0]["cycles"]["F26"]
    assert (
        list(current_cycle) == ["label", "statewide", "districts"]
        and current_cycle["label"] is None
    )


def test_refresh_scans_ledger_and_voter_file_once(spark, sample, tmp_path):
    season = Season(spark, sample, "2026 Fall General")
    sources = (
        "ballots",
        "voters",
        "prior_ballots",
        "baseline_turnout",
        "extra_turnout",
    )
    with track_rows_read(spark) as rows_read:
        refresh(spark, season, tmp_path, run_time=TODAY)
    row_counts = {name: season.table(name).count() for name in sources}
    assert (
        row_counts["ballots"] + row_counts["voters"]
        < rows_read.total
        < sum(row_counts.values()) + row_counts["ballots"] / 2
    )
