"""Approximate distinct counts, overlaps and quantiles from Spark's built-in sketches."""

from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlytally.config import DEFAULT_AS_OF
from earlytally.functions.ballots import is_live
from earlytally.functions.dates import loaded_since, local_time
from earlytally.functions.voters import has_valid_score
from earlytally.operators.cohorts import COHORTS
from earlytally.operators.counting import build_key_spine, union_tables
from earlytally.plans.season import Data, Season
from earlytally.sinks.batch_tables import BatchTable
from earlytally.sinks.outputs import write_table
from earlytally.workspace import resolve_output_dir

# Log2 sketch sizes. HLL: at most 16 KB with 0.8% standard error. Theta: at most 1 MB with 0.4% standard error.
_HLL_LG_CONFIG_K = 14
_THETA_LG_NOM_ENTRIES = 16
_QUANTILES = {"p10": 0.10, "p25": 0.25, "p50": 0.50, "p75": 0.75, "p90": 0.90}


def approx_distinct_voters(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Count live rows and estimate distinct voters per election and locality using stored HyperLogLog sketches.

    If `out_dir` already contains sketches, only their latest load and newer loads are read. The latest load is sketched
    separately because it may have late-arriving rows: it is recomputed if the source still contains it.
    """
    season = Season.of(spark, data)
    group_keys = ["election_name", "locality_name"]
    merge_aggs = [
        F.sum("live_rows").alias("live_rows"),
        F.hll_union_agg("sketch").alias("sketch"),
    ]
    sketch_table = BatchTable(
        spark, f"{resolve_output_dir(spark, out_dir, 'sketches')}/voter_sketches"
    )
    batch_id = sketch_table.next_batch()
    stored_dfs = [sketch_table.read([batch_id - 1])] if batch_id else []
    last_load_ts = (
        stored_dfs[0].selectExpr("string(max(loaded_ts))").first()[0]
        if stored_dfs
        else None
    )

    live_df = season.table("ballots").filter(
        is_live(season.codes) & loaded_since(last_load_ts)
    )
    live_df = live_df.dropna(subset=["election_name", "voter_id"])
    earliest_ts, latest_ts = live_df.selectExpr(
        "string(min(loaded_ts))", "string(max(loaded_ts))"
    ).first()
    is_last = (F.col("loaded_ts") == local_time(latest_ts or last_load_ts)).alias(
        "is_last"
    )
    max_ts = F.max("loaded_ts").alias("loaded_ts")
    sketch = F.hll_sketch_agg("voter_id", _HLL_LG_CONFIG_K)
    sketches_df = live_df.groupBy(*group_keys, is_last).agg(
        F.count("*").alias("live_rows"), sketch.alias("sketch"), max_ts
    )
    for previous_df in stored_dfs:
        retained_df = previous_df.filter(
            ~F.col("loaded_ts").eqNullSafe(local_time(earliest_ts))
        )
        sketches_df = (
            union_tables([retained_df, sketches_df])
            .drop("is_last")
            .groupBy(*group_keys, is_last)
            .agg(*merge_aggs, max_ts)
        )
    sketch_table.write(sketches_df, batch_id)

    level = (
        F.when(F.grouping("locality_name") == 1, "election")
        .otherwise("locality")
        .alias("level")
    )
    rollup_df = (
        sketch_table.read([batch_id])
        .groupingSets([group_keys, group_keys[:1]], *group_keys)
        .agg(level, *merge_aggs)
    )
    return rollup_df.select(
        "level",
        *group_keys,
        "live_rows",
        F.hll_sketch_estimate("sketch").alias("approx_voters"),
    )


def approx_cohort_overlap(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Estimate the union and intersection size of each cohort pair using one stored theta sketch per cohort."""
    season = Season.of(spark, data)
    registered_df = season.table("voters").selectExpr("'REG' AS cohort", "voter_id")
    members_df = union_tables(
        [
            season.early_voters(as_of).rows(),
            registered_df,
            build_key_spine(spark, "cohort", COHORTS),
        ]
    )
    sketches_df = members_df.groupBy("cohort").agg(
        F.theta_sketch_agg("voter_id", _THETA_LG_NOM_ENTRIES).alias("sketch")
    )
    stored_df = write_table(
        sketches_df, resolve_output_dir(spark, out_dir, "sketches"), "cohort_sketches"
    )

    pivot_exprs = [
        f"max(sketch) FILTER (WHERE cohort = '{name}') AS in_{name}" for name in COHORTS
    ]
    pairs = [
        f"'{a}', '{b}', in_{a}, in_{b}" for a, b in combinations(sorted(COHORTS), 2)
    ]
    return (
        stored_df.selectExpr(*pivot_exprs)
        .selectExpr(
            f"stack({len(pairs)}, {', '.join(pairs)}) AS (cohort_a, cohort_b, a, b)"
        )
        .withColumn(
            "approx_union",
            F.theta_sketch_estimate(F.theta_union("a", "b", _THETA_LG_NOM_ENTRIES)),
        )
        .withColumn(
            "approx_shared",
            F.least(
                "approx_union", F.theta_sketch_estimate(F.theta_intersection("a", "b"))
            ),
        )
        .drop("a", "b")
    )


def approx_score_quantiles(
    spark: SparkSession, data: Data, rank_error: float = 0.002
) -> DataFrame:
    """Estimate support score quantiles per county, split by whether the voter has voted."""
    quantiles = F.percentile_approx(
        "support_score", list(_QUANTILES.values()), int(1 / rank_error)
    )
    quantile_cols = [quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)]
    scored_df = (
        Season.of(spark, data)
        .electorate("county_name", "support_score")
        .filter(has_valid_score())
    )
    return scored_df.groupBy("county_name", "voted").agg(
        F.count("*").alias("scored"), *quantile_cols
    )
