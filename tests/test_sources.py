"""Tests for reading file, catalog and JDBC sources with declared schemas."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from earlytally import Season
from earlytally.errors import SchemaError
from earlytally.sources.ledger_files import ledger_file_source, parse_lines
from earlytally.sources.readers import (
    CatalogSource,
    DatabaseSource,
    FileSource,
    read_source,
    parse_source,
)
from tests.brute_force import parse_csv_strict
from tests.support import (
    collect_sorted_rows,
    track_rows_read,
    spark_settings,
    write_tables,
)

RUNOFF = "Mayor's Runoff"
LIVE_ROWS = [
    (
        None,
        RUNOFF,
        "Marked",
        "2026-03-08 02:30:00.000001",
        "",
        "VÉLOQUAY \U0001f5f3",
        "x" * 40_000,
        " 02",
    ),
    (-(2**63), RUNOFF, "Deleted ", "2026-10-01 00:00:00", None, None, None, None),
    *[(5, RUNOFF, "Issued", None, "True", "ALDER CO", "East", "01")] * 2,
    (2**63 - 1, RUNOFF, "", None, "True", "ALDER CO", "East", "01"),
]
EXCLUDED_ROWS = [
    (1, RUNOFF + " ", "Marked", "2026-01-01 00:00:00"),
    (2, RUNOFF, "Deleted"),
    (3, RUNOFF.upper(), "Marked"),
]


def test_read_source_reports_invalid_columns_and_drops_extra_columns(spark):
    invalid_df = spark.range(1).selectExpr("CAST(id AS STRING) AS voter_id")
    with pytest.raises(
        SchemaError,
        match=r"extra_turnout.voter_id is string.*extra_turnout.early_flag is missing",
    ):
        read_source(spark, invalid_df, "extra_turnout")
    extra_column_df = spark.range(1).selectExpr(
        "'x' AS note", "'True' AS early_flag", "id AS voter_id"
    )
    assert read_source(spark, extra_column_df, "extra_turnout").columns == [
        "voter_id",
        "early_flag",
    ]


def test_catalog_source_maps_column_names_and_types(spark):
    spark.sql("SELECT '12' AS StateId, true AS Early").createOrReplaceTempView(
        "last_turnout"
    )
    column_mapping = {
        "voter_id": "CAST(StateId AS BIGINT)",
        "early_flag": "initcap(string(Early))",
    }
    source = CatalogSource("last_turnout", column_mapping)
    assert collect_sorted_rows(read_source(spark, source, "extra_turnout")) == [
        (12, "True")
    ]


def test_file_source_reads_csv(spark, tmp_path):
    (tmp_path / "turnout.csv").write_text("voter_id,early_flag\n12,True\n")
    source = FileSource(
        str(tmp_path), "csv", "voter_id bigint, early_flag string", {"header": "true"}
    )
    assert collect_sorted_rows(read_source(spark, source, "extra_turnout")) == [
        (12, "True")
    ]


def test_ledger_files_are_read_line_by_line(spark, tmp_path):
    (tmp_path / "monday.csv").write_text(
        "voter_id,election_name\r\n12,fall,Marked,,,,,\r\n"
    )
    parsed_df = parse_lines(
        read_source(spark, ledger_file_source(str(tmp_path)), "ledger_lines")
    ).orderBy("line_id")
    assert parsed_df.select("file_name", "outcome").collect() == [
        ("monday.csv", "header"),
        ("monday.csv", "loaded"),
    ]


def test_parse_source_infers_type_from_config_keys():
    configs = [
        "folder",
        {"path": "folder", "format": "orc"},
        {"table": "t"},
        {"url": "jdbc:x", "table": "t"},
    ]
    assert [type(source) for source in map(parse_source, configs)] == [
        str,
        FileSource,
        CatalogSource,
        DatabaseSource,
    ]


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    """Return a ledger source backed by embedded Derby. Derby ignores trailing spaces when comparing strings."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("database"), ballots=LIVE_ROWS + EXCLUDED_ROWS
    )
    url = "jdbc:derby:memory:test_ledger"
    options = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    writer = spark.read.parquet(f"{data_dir}/ballots.parquet").write
    writer.option(
        "createTableColumnTypes", "election_name VARCHAR(99), ballot_status VARCHAR(99)"
    )
    writer.jdbc(f"{url};create=true", "ledger", properties=options)
    return DatabaseSource(
        url, "ledger", split_column='"voter_id"', pieces=4, options=options
    )


def test_jdbc_source_reads_all_rows_across_multiple_partitions(spark, database):
    ledger_df = read_source(spark, database, "ballots")
    assert ledger_df.count() == len(LIVE_ROWS + EXCLUDED_ROWS)
    assert ledger_df.select(F.spark_partition_id()).distinct().count() > 1


def test_jdbc_source_pushes_down_election_filter(spark, database, capsys):
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "9999"}):
        Season(spark, {"ballots": database}).best_ballots().explain()
    pushed_filters = (
        capsys.readouterr().out.partition("PushedFilters")[2].partition("ReadSchema")[0]
    )
    assert RUNOFF in pushed_filters and "Deleted" not in pushed_filters


def test_jdbc_source_reads_only_latest_rows_to_resolve_active_election(spark, database):
    season = Season(spark, {"ballots": database})
    season.table("ballots")
    with track_rows_read(spark) as rows_read:
        assert season.election == RUNOFF
    assert rows_read.total == 2


def test_parse_lines_outcomes(spark):
    # These lines are synthetic, and most are intentionally malformed.
    expected_outcomes = {
        "": "blank",
        " ": "bad_shape",
        "voter_id,anything": "header",
        '"voter_id",,,,,,,': "bad_id",
        ",,,,,,,": "loaded",
        ",,,,,,": "bad_shape",
        ",,,,,,,,": "bad_shape",
        ',,,,,,,,"': "bad_shape",
        "1;a;b;;c;d;e;f": "bad_shape",
        '1,"open,b,,c,d,e,f': "bad_shape",
        '1, "a",b,,c,d,e,f': "bad_shape",
        "1\n,,,,,,,": "bad_id",
        "9" * 19 + ",,,never,,,,": "bad_id",
        "9" * 18 + ",,,2024-02-29 23:59:59,,,,": "loaded",
        "1,,,2026-02-29 00:00:00,,,,": "bad_time",
        "1,,,2026-10-01 23:59:60,,,,": "bad_time",
        "1,,,0000-01-01 00:00:00,,,,": "bad_time",
        "1,,,2026-10-01 09:00:00 ,,,,": "bad_time",
        '1,,,,,,"' + 'a,""' * 50_000 + '",': "loaded",
    }
    parsed_rows = parse_lines(
        spark.createDataFrame(
            [(line,) for line in expected_outcomes], "raw_line string"
        )
    ).collect()
    assert {row.raw_line: row.outcome for row in parsed_rows} == expected_outcomes
    assert parsed_rows[-1].precinct_name == 'a,"' * 50_000


def test_parse_lines_matches_reference_parser_on_short_quote_and_comma_sequences(spark):
    lines = [
        ",,,," + "".join(suffix)
        for length in range(9)
        for suffix in product('a,"', repeat=length)
    ]
    for row in parse_lines(
        spark.createDataFrame([(line,) for line in lines], "raw_line string")
    ).collect():
        fields = parse_csv_strict(row.raw_line) or []
        expected = (
            ("loaded", *(field or None for field in fields))
            if len(fields) == 8
            else ("bad_shape", *[None] * 8)
        )
        assert row[1:] == expected
