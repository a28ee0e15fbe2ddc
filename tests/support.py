"""Helpers for comparing results with SQL and for building small tables."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from earlytally.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample tables.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@contextmanager
def spark_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def track_rows_read(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Count the source rows read by jobs in the block using task metrics. The yielded `total` is populated on exit."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    rows_read = SimpleNamespace(total=0)
    sc.setJobGroup(job_group, "measured by a test")
    try:
        yield rows_read
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    for stage_id in stage_ids:
        # In long sessions, Spark evicts skipped stages from the status store. They read no rows, so ignore them.
        with suppress(Py4JJavaError):
            rows_read.total += status_store.lastStageAttempt(stage_id).inputRecords()


def fail_on_read(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that raises an error when any row is read."""
    return df.filter(
        "assert_true(spark_partition_id() < 0, 'a failure made up for the test') IS NULL"
    )


def write_rows(path: Path, table: str, rows: Iterable[Sequence | Mapping]) -> None:
    """Write rows to a Parquet file using the schema of `table`.

    Each row is a mapping or a sequence of leading column values. Dates and timestamps may be ISO strings.
    """
    schema = SCHEMAS[table]
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in rows
    ]
    arrays = {
        name: pa.array([row.get(name) for row in records]).cast(_ARROW_TYPES[dtype])
        for name, dtype in schema.items()
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(arrays), path)


def write_tables(data_dir: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write all input tables to `data_dir`. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, ()))
    return str(data_dir)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')")
    return conn


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return connect(data_dir).sql(sql).fetchall()


def read_column(data_dir: str, table: str, column: str) -> list:
    return pq.read_table(f"{data_dir}/{table}.parquet")[column].to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    return in_order(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if value is None:
            return (0,)
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, round(value, 6))
        return (1, value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
                math.isnan(left) and math.isnan(right)
            )
        return left == right

    actual = in_order(actual)
    expected = in_order(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `result_df` has the same columns, types and rows as the DuckDB result, including duplicates."""
    expected = connect(data_dir).sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(map(tuple, result_df.collect()), expected.fetchall())
