"""A validated snapshot of the six source tables, so that all jobs in a daily run read the same data."""

from collections import defaultdict
from collections.abc import Mapping
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from earlytally.functions.text import partition_key
from earlytally.operators.counting import union_tables, sum_measures
from earlytally.operators.grouping import repartition_and_aggregate
from earlytally.plans.season import Data, Season
from earlytally.plans.together import run_concurrently
from earlytally.session import default_settings
from earlytally.sinks import files
from earlytally.sinks.outputs import output_exists, write_table
from earlytally.sources.schemas import SCHEMAS, to_ddl
from earlytally.workspace import resolve_output_dir

TABLES = (
    "ballots",
    "voters",
    "locality_map",
    "baseline_turnout",
    "extra_turnout",
    "prior_ballots",
)
_PROFILE_SCHEMA = "table_name string, column_name string, row_count bigint, null_count bigint, distinct_count bigint"
# One open writer per election lets a task skip sorting its ledger partition. Past this limit it sorts the remaining rows.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
# Cap cardinality in the shared shuffle, where a single task may hold every distinct value of each column.
_LOW_CARDINALITY_THRESHOLD = 100_000
_APPROX_DISTINCT_RSD = 0.15


def source_snapshot(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the snapshot in `out_dir` and return an exact profile of every stored column.

    All schemas are validated before anything is written. The stored profile acts as a commit marker: it is truncated
    first and written last, so `open_snapshot` never returns tables from two different runs.
    """
    season = Season.of(spark, data)
    tables = {name: season.table(name) for name in TABLES}
    out_dir = resolve_output_dir(spark, out_dir, "snapshot")
    if output_exists(spark, out_dir, "profile"):
        write_table(spark.createDataFrame([], _PROFILE_SCHEMA), out_dir, "profile")
    with default_settings(spark, _CONCURRENT_WRITER_CONF):
        snapshot_tables = run_concurrently(
            spark,
            [partial(_copy, rows, out_dir, name) for name, rows in tables.items()],
        )
    return write_table(
        profile_columns(dict(zip(tables, snapshot_tables))), out_dir, "profile"
    )


def open_snapshot(
    spark: SparkSession, folder: str, election: str | None = None
) -> dict[str, DataFrame]:
    """Read a committed snapshot as sources for a `Season`. If `election` is set, read only its ledger partition."""
    profile_path = f"{folder}/profile"
    if (
        not files.exists(spark, profile_path)
        or spark.read.schema(_PROFILE_SCHEMA).parquet(profile_path).isEmpty()
    ):
        raise FileNotFoundError(f"{folder} holds no finished snapshot.")
    schemas = {**SCHEMAS, "ballots": {**SCHEMAS["ballots"], "election_key": "string"}}
    tables = {
        name: spark.read.schema(to_ddl(schemas[name])).parquet(f"{folder}/{name}")
        for name in TABLES
    }
    if election is not None:
        tables["ballots"] = tables["ballots"].filter(
            F.col("election_key") == partition_key(F.lit(election))
        )
    return {name: rows.drop("election_key") for name, rows in tables.items()}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, null count and exact distinct count of every column.

    Low-cardinality columns shrink through partial aggregation and share one shuffle. Each high-cardinality column,
    such as an id, is aggregated separately with parallelism sized to its table. Cardinality estimates only select the
    strategy and do not affect the results.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = [(table, name) for table, rows in tables.items() for name in rows.columns]
    cardinalities = chain(
        *run_concurrently(
            spark, [partial(_estimate_cardinalities, rows) for rows in tables.values()]
        )
    )
    high_cardinality_jobs = []
    low_cardinality_columns = defaultdict(dict)
    for column_id, ((table, name), cardinality) in enumerate(
        zip(columns, cardinalities)
    ):
        if cardinality > _LOW_CARDINALITY_THRESHOLD:
            high_cardinality_jobs.append(
                partial(_count_column_values, tables[table], name, column_id)
            )
        else:
            low_cardinality_columns[table][name] = column_id
    value_counts = run_concurrently(spark, high_cardinality_jobs)
    if low_cardinality_columns:
        value_counts.append(_count_values_batched(tables, low_cardinality_columns))
    partial_counts = union_tables(value_counts).selectExpr(
        "id",
        "count AS row_count",
        "IF(missing, count, 0) AS null_count",
        "IF(missing, 0, 1) AS distinct_count",
    )
    column_spine = spark.range(len(columns), numPartitions=1)
    table_names, column_names = (F.lit(list(names)) for names in zip(*columns))
    return (
        union_tables([partial_counts, column_spine])
        .groupBy(
            table_names[F.col("id")].alias("table_name"),
            column_names[F.col("id")].alias("column_name"),
        )
        .agg(*sum_measures(["row_count", "null_count", "distinct_count"]))
    )


def _estimate_cardinalities(rows: DataFrame) -> Row:
    return rows.agg(
        *(F.approx_count_distinct(name, _APPROX_DISTINCT_RSD) for name in rows.columns)
    ).first()


def _count_column_values(rows: DataFrame, name: str, number: int) -> DataFrame:
    """Return one row per distinct value: the column's `number` as `id`, a `missing` null flag and the value's `count`."""
    value_counts = repartition_and_aggregate(
        rows.select(F.col(name).alias("value")), "value", F.count("*").alias("count")
    )
    return value_counts.selectExpr(
        f"{number} AS id", "value IS NULL AS missing", "count"
    )


def _count_values_batched(
    tables: Mapping[str, DataFrame], column_ids: Mapping[str, Mapping[str, int]]
) -> DataFrame:
    """Count values like `_count_column_values`, in one shuffle for all of `column_ids` (keyed by table, then column)."""
    projected_tables = {
        table: tables[table].select(*names) for table, names in column_ids.items()
    }
    dtypes = sorted(
        {dtype for rows in projected_tables.values() for _, dtype in rows.dtypes}
    )

    def unpivot_columns(table: str, rows: DataFrame) -> DataFrame:
        # Use one struct field per data type, because comparing values as strings would be slower and inexact.
        def build_struct_expr(name: str, column_dtype: str) -> str:
            typed_fields = [
                f"{name if dtype == column_dtype else f'CAST(NULL AS {dtype})'} AS as_{dtype}"
                for dtype in dtypes
            ]
            return f"struct({column_ids[table][name]} AS id, {name} IS NULL AS missing, {', '.join(typed_fields)})"

        return rows.selectExpr(
            f"inline(array({', '.join(build_struct_expr(*column) for column in rows.dtypes)}))"
        )

    unpivoted = union_tables(
        unpivot_columns(table, rows) for table, rows in projected_tables.items()
    )
    return (
        unpivoted.groupBy(*unpivoted.columns).count().select("id", "missing", "count")
    )


def _copy(rows: DataFrame, folder: str, name: str) -> DataFrame:
    if name != "ballots":
        return write_table(rows, folder, name)
    with_partition_key = rows.withColumn("election_key", partition_key("election_name"))
    return write_table(with_partition_key, folder, name, ["election_key"]).drop(
        "election_key"
    )
