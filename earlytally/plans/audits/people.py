"""Record-level audits: duplicate voter detection and ballot sampling for manual review."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earlytally.operators.components import connected_components
from earlytally.operators.joins import join_null_safe
from earlytally.operators.profiles import with_turnout
from earlytally.plans.season import Data, Season
from earlytally.workspace import materialize_as_table


def voter_identity_clusters(spark: SparkSession, data: Data) -> DataFrame:
    """Cluster voter ids that belong to the same person, linked transitively by shared voter-file ids.

    A cluster with more than one returned ballot is a person the reports count more than once.
    """
    season = Season.of(spark, data)
    return build_identity_clusters(season.table("voters"), season.best_ballots())


def build_identity_clusters(voters: DataFrame, best: DataFrame) -> DataFrame:
    id_pairs = voters.select("voter_id", "voter_file_id").dropna()
    id_bounds = id_pairs.groupBy("voter_file_id").agg(
        F.min("voter_id").alias("lowest"), F.max("voter_id").alias("highest")
    )
    # Linking each voter id to the minimum id for its file id yields the same components as linking every pair.
    shared_file_ids = materialize_as_table(
        id_bounds.filter("lowest < highest").drop("highest")
    )
    edges = (
        id_pairs.join(shared_file_ids, "voter_file_id")
        .filter("voter_id != lowest")
        .selectExpr("lowest AS a", "voter_id AS b")
    )
    members = connected_components(edges.distinct()).withColumnRenamed(
        "node", "voter_id"
    )
    clusters = (
        with_turnout(members, best)
        .groupBy("component")
        .agg(
            F.min("voter_id").alias("cluster_id"),
            F.count("*").alias("cluster_size"),
            F.count_if("voted").alias("cluster_returns"),
        )
    )
    return members.join(materialize_as_table(clusters), "component").drop("component")


def audit_sample(
    spark: SparkSession,
    data: Data,
    seed: str = "audit-1",
    one_in: int = 50,
    at_least: int = 3,
) -> DataFrame:
    """Return a sample of returned ballots, stratified by locality and method and reproducible from the seed.

    Each ballot's `ticket` is the SHA-256 hash of `<seed>:<voter id>`, and the lowest hashes per stratum are selected.
    Hashes are uniformly distributed, so they are counted in 4,096 buckets and only buckets that overlap the sample
    are sorted.
    """
    stratum_keys = ["locality_name", "method"]
    hashed_ballots = (
        Season.of(spark, data)
        .best_ballots("locality_name")
        .filter("returned AND voter_id IS NOT NULL")
        .select(
            "voter_id",
            *stratum_keys,
            F.sha2(F.concat(F.lit(f"{seed}:"), "voter_id"), 256).alias("ticket"),
        )
        .withColumn("ticket_range", F.left("ticket", F.lit(3)))
    )
    stratum_window = Window.partitionBy(*stratum_keys)
    sampled_buckets = (
        hashed_ballots.groupBy(*stratum_keys, "ticket_range")
        .count()
        .withColumn(
            "lower_tickets",
            F.sum("count").over(stratum_window.orderBy("ticket_range"))
            - F.col("count"),
        )
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn(
            "draws",
            F.expr(
                f"least(stratum_size, greatest({at_least}, (stratum_size - 1) DIV {one_in} + 1))"
            ),
        )
        .filter("lower_tickets < draws")
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*stratum_keys, "ticket_range").orderBy("ticket")
    )
    return (
        join_null_safe(hashed_ballots, sampled_buckets, [*stratum_keys, "ticket_range"])
        .withColumn("place", F.col("lower_tickets") + rank_in_bucket)
        .filter("place <= draws")
        .selectExpr(
            "voter_id",
            *stratum_keys,
            "ticket",
            "stratum_size",
            "stratum_size / draws AS weight",
        )
    )
