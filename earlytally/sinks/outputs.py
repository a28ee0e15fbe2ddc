"""Read and write named outputs in a folder. Overwriting one output does not affect the rest of the folder."""

import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from earlytally.sinks import files

_PII_FIELDS = {"voter_id", "voter_file_id"}
# Holds staged and replaced outputs. They are never cleaned up here, so set a retention policy on this folder.
_VERSIONS_DIR = "_versions"
_READY = "ready"


def write_report(
    report: DataFrame, folder: str, name: str, optional: Sequence[str] = ()
) -> DataFrame:
    """Publish `report` as UTF-8 JSON Lines, preserving row order, and return the written data.

    Null fields are written unless listed in `optional`. The previous version stays in place until the new one is
    complete. Reports are public, so a voter identifier field at any nesting level raises ValueError.
    """
    pii_fields = _PII_FIELDS & _collect_field_names(report.schema)
    if pii_fields:
        raise ValueError(
            f"Report {name!r} must hold aggregates only, but has {', '.join(sorted(pii_fields))}."
        )
    write_fn = partial(report.write.json, ignoreNullFields=False)
    if optional:
        json_line = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        write_fn = report.select(
            F.regexp_replace(json_line, f',"({"|".join(optional)})":null', "")
        ).write.text
    write_and_swap(report.sparkSession, folder, name, write_fn)
    return read_report(report.sparkSession, folder, name, report.schema)


def read_report(
    spark: SparkSession, folder: str, name: str, schema: StructType | str
) -> DataFrame:
    return spark.read.json(f"{folder}/{name}", schema=schema, mode="FAILFAST")


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite an internal Parquet table and read it back. A failed write leaves the previous version intact."""
    path = f"{folder}/{name}"
    # Overwriting an input would leave the caller's query plans pointing at files that no longer exist.
    if files.reads_from_folder(df, path):
        raise ValueError(
            f"Cannot replace {path} with rows that are read from it; choose another output folder."
        )
    write_and_swap(
        df.sparkSession, folder, name, df.write.partitionBy(*partition_by).parquet
    )
    return read_table(folder, name, like=df)


def replace_partitions(
    df: DataFrame,
    folder: str,
    name: str,
    column: str,
    partitions_df: DataFrame | None = None,
) -> None:
    """Overwrite only the partitions of a Parquet table whose `column` value appears in `df`.

    `partitions_df` may list additional partitions, which are dropped if `df` has no rows for them. Dynamic partition
    overwrite cannot drop a partition, so in that rare case the whole table is rewritten.
    """
    path = f"{folder}/{name}"
    if output_exists(df.sparkSession, folder, name) and partitions_df is not None:
        existing_df = read_table(folder, name, like=df)
        if not existing_df.join(
            partitions_df.select(column).subtract(df.select(column)),
            column,
            "left_semi",
        ).isEmpty():
            merged_df = existing_df.join(
                partitions_df, column, "left_anti"
            ).unionByName(df)
            return write_and_swap(
                df.sparkSession,
                folder,
                name,
                merged_df.write.partitionBy(column).parquet,
            )
    df.write.option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(
        path, mode="overwrite"
    )


def merge_table(df: DataFrame, folder: str, name: str, key: str) -> DataFrame:
    """Upsert `df` into a small Parquet table by `key` and return the updated table."""
    if output_exists(df.sparkSession, folder, name):
        df = df.unionByName(
            read_table(folder, name, like=df).join(df, key, "left_anti")
        )
    write_and_swap(df.sparkSession, folder, name, df.write.parquet)
    return read_table(folder, name, like=df)


def read_table(folder: str, name: str, like: DataFrame) -> DataFrame:
    """Read a table with the schema and column order of `like`, even if the table is empty or partitioned."""
    return (
        like.sparkSession.read.schema(like.schema)
        .parquet(f"{folder}/{name}")
        .selectExpr(*like.columns)
    )


def write_and_swap(
    spark: SparkSession, folder: str, name: str, write_fn: Callable[[str], None]
) -> None:
    """Call `write_fn` with a staging path, then swap the result into place once the write succeeds."""
    _finish_swap(spark, folder, name)
    staging_path = _version_path(folder, name, f"{uuid.uuid4().hex}-draft")
    write_fn(staging_path)
    files.move(spark, staging_path, _version_path(folder, name, _READY))
    _finish_swap(spark, folder, name)


def output_exists(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the output exists, after finishing any swap left pending by an interrupted run."""
    _finish_swap(spark, folder, name)
    return files.exists(spark, f"{folder}/{name}")


def _finish_swap(spark: SparkSession, folder: str, name: str) -> None:
    """Promote the ready version, if any, and archive the output it replaces.

    The output is missing between the two renames, so the ready version uses a fixed path that any run can recover from.
    """
    current_path = f"{folder}/{name}"
    ready_path = _version_path(folder, name, _READY)
    if not files.exists(spark, ready_path):
        return
    if files.exists(spark, current_path):
        files.move(
            spark,
            current_path,
            _version_path(folder, name, f"{uuid.uuid4().hex}-replaced"),
        )
    files.move(spark, ready_path, current_path)
    spark.catalog.refreshByPath(current_path)


def _version_path(folder: str, name: str, state: str) -> str:
    return f"{folder}/{_VERSIONS_DIR}/{name}-{state}"


def _collect_field_names(dtype: DataType) -> set[str]:
    if isinstance(dtype, StructType):
        return set(dtype.names).union(
            *(_collect_field_names(field.dataType) for field in dtype)
        )
    if isinstance(dtype, ArrayType):
        return _collect_field_names(dtype.elementType)
    if isinstance(dtype, MapType):
        return _collect_field_names(dtype.valueType)
    return set()
