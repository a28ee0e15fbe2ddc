"""Summarize published outputs by reading the files back instead of relying on the run that wrote them."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlytally.operators.cohorts import RACE_COLUMNS
from earlytally.operators.counting import build_key_spine, union_tables


@dataclass(frozen=True)
class _OutputSpec:
    """The partial read schema and per-record SQL expressions used to summarize an output."""

    fields: str
    records: str = "1"
    returned: str = "VotedCount"
    through: str = "NULL"


_CYCLE_SCHEMA = f"struct<through: string, statewide: struct<{', '.join(f'{race}: bigint' for race in RACE_COLUMNS)}>>"
_OUTPUT_SPECS = {
    "precincts": _OutputSpec("VotedCount bigint"),
    "counties": _OutputSpec("VotedCount bigint"),
    "cds": _OutputSpec(
        "districts array<struct<VotedCount: bigint>>, by_county array<struct<CD: string>>",
        records="size(districts) + size(by_county)",
        returned="aggregate(districts.VotedCount, 0L, (total, voted) -> total + voted)",
    ),
    "summary": _OutputSpec("VotedCount bigint"),
    "daily": _OutputSpec("TotalReturned bigint", returned="TotalReturned"),
    "metadata": _OutputSpec("election_name string", returned="NULL"),
    "race": _OutputSpec(
        f"`current` string, sameday string, cycles map<string, {_CYCLE_SCHEMA}>",
        records="size(cycles)",
        returned=" + ".join(
            f"cycles[`current`].statewide.{race}" for race in RACE_COLUMNS
        ),
        through="cycles[sameday].through",
    ),
}
OUTPUTS = tuple(_OUTPUT_SPECS)


def describe_outputs(
    spark: SparkSession, out_dir: str, outputs: Iterable[str]
) -> DataFrame:
    """Return each output's record count, returned ballot count and same-day cutoff, if any."""
    return describe_files(spark, {name: [f"{out_dir}/{name}"] for name in outputs})


def describe_files(spark: SparkSession, paths: Mapping[str, list[str]]) -> DataFrame:
    """Return the `describe_outputs` summary for outputs stored in the given JSON files or directories."""
    output_names = list(paths)
    metric_dfs = [
        spark.read.json(
            paths[name], _OUTPUT_SPECS[name].fields, mode="FAILFAST"
        ).selectExpr(
            f"'{name}' AS output",
            f"CAST({_OUTPUT_SPECS[name].records} AS BIGINT) AS records",
            f"CAST({_OUTPUT_SPECS[name].returned} AS BIGINT) AS returned",
            f"CAST({_OUTPUT_SPECS[name].through} AS STRING) AS through",
        )
        for name in output_names
    ]
    return (
        union_tables([build_key_spine(spark, "output", output_names), *metric_dfs])
        .groupBy("output")
        .agg(
            F.expr("coalesce(sum(records), 0L) AS records"),
            F.expr(
                "IF(output = 'metadata', NULL, coalesce(sum(returned), 0L)) AS returned"
            ),
            F.max("through").alias("through"),
        )
    )
