"""Source definitions and readers for the input tables.

Every source takes `columns`, SQL expressions that derive declared columns from differently named or typed ones, such
as `{"voter_id": "CAST(StateId AS BIGINT)"}`.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from earlytally.sources.schemas import SCHEMAS, enforce_schema, to_ddl

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FileSource:
    """Files in any format Spark supports. Untyped formats such as CSV require a `schema`."""

    path: str
    format: str = "parquet"
    schema: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str] = field(default_factory=dict)

    def load(self, spark: SparkSession) -> DataFrame:
        return _add_derived_columns(
            spark.read.load(self.path, self.format, self.schema, **self.options),
            self.columns,
        )


@dataclass(frozen=True)
class CatalogSource:
    """A table or view in the session catalog."""

    table: str
    columns: Mapping[str, str] = field(default_factory=dict)

    def load(self, spark: SparkSession) -> DataFrame:
        return _add_derived_columns(spark.table(self.table), self.columns)


@dataclass(frozen=True)
class DatabaseSource:
    """A SQL database table, read over JDBC in parallel and range-partitioned on `split_column`.

    `split_column` must use the database's identifier syntax, including any quotes. It should be an indexed, evenly
    distributed numeric column such as a row ID; nulls go to the first partition. `prefilter` holds equality predicates
    that may be pushed down to fetch fewer rows. The database can still return inexact matches, so callers must reapply
    the filter in Spark.
    """

    url: str = field(repr=False)
    table: str
    split_column: str | None = None
    pieces: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    columns: Mapping[str, str] = field(default_factory=dict)
    prefilter: Mapping[str, str] = field(default_factory=dict)

    def load(self, spark: SparkSession) -> DataFrame:
        df = (
            self._reader(spark)
            .options(dbtable=self.table, **self._ranges(spark))
            .load()
        )
        df = _add_derived_columns(df, self.columns)
        for name, value in self.prefilter.items():
            if name in df.columns:
                # Use a range predicate: with an equality, Spark would optimize away the exact filter as redundant.
                df = df.filter(F.col(name).between(value, value))
        # Spark does not recheck pushed-down filters, but databases often ignore case and trailing spaces. Casting to
        # binary and back blocks predicate pushdown on string columns, so Spark does the exact comparison itself.
        string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
        return df.withColumns(
            {name: df[name].cast("binary").cast("string") for name in string_cols}
        )

    def greatest(self, spark: SparkSession, column: str) -> str | None:
        """Query the database for a declared column's maximum, as a string. Return None if Spark derives the column."""
        source_col = self.columns.get(column, column).strip("`")
        if (
            source_col
            not in self._reader(spark).option("dbtable", self.table).load().columns
        ):
            return None
        quoted_col = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(source_col)
        max_df = (
            self._reader(spark)
            .option("query", f"SELECT MAX({quoted_col}) AS high FROM {self.table}")
            .load()
        )
        return max_df.selectExpr("CAST(high AS STRING)").first()[0]

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        options = {
            "url": self.url,
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.options,
        }
        return spark.read.format("jdbc").options(**options)

    def _ranges(self, spark: SparkSession) -> dict[str, object]:
        if self.split_column is None:
            log.warning(
                "%s has no split_column, so a single task reads all of it.", self.table
            )
            return {}
        bounds_query = f"SELECT MIN({self.split_column}) AS low, MAX({self.split_column}) AS high FROM {self.table}"
        lower_bound, upper_bound = (
            self._reader(spark).option("query", bounds_query).load().first()
        )
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": self.split_column,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
            "numPartitions": self.pieces,
        }


Source = str | DataFrame | FileSource | CatalogSource | DatabaseSource


def parse_source(description: str | Mapping[str, object]) -> Source:
    """Build a source from a settings file entry: either a path or the fields of one of the source classes."""
    if isinstance(description, str):
        return description
    if "url" in description:
        return DatabaseSource(**description)
    return (
        FileSource(**description)
        if "path" in description
        else CatalogSource(**description)
    )


def read_source(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read `source` and enforce the schema of `table`. A string is treated as a Parquet path."""
    if isinstance(source, str):
        source = FileSource(source)
    return enforce_schema(
        source if isinstance(source, DataFrame) else source.load(spark), table
    )


def read_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from `folder` and its subfolders, oldest first, using the schema of `table`."""
    reader = spark.readStream.schema(to_ddl(SCHEMAS[table])).option(
        "recursiveFileLookup", "true"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def folder_sources(folder: str) -> dict[str, Source]:
    """Map each input table to its `<table>.parquet` path in `folder`."""
    return {table: f"{folder}/{table}.parquet" for table in SCHEMAS}


def _add_derived_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    return (
        df.withColumns({name: F.expr(sql) for name, sql in columns.items()})
        if columns
        else df
    )
