"""Test that snapshots stay exact and task sizes stay bounded for high-cardinality columns."""

import re

from pyspark.sql import functions as F

from earlytally.operators.grouping import repartition_and_aggregate
from earlytally.plans.loads import snapshot
from earlytally.sinks.outputs import write_table
from tests.support import collect_sorted_rows, spark_settings, write_tables


def test_high_cardinality_profiling_scales_partitions_with_row_count(spark, capsys):
    df = spark.range(2_400_000).selectExpr(
        "id",
        "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN '' ELSE string(id) END AS text",
        "CASE id % 4 WHEN 0 THEN double('NaN') WHEN 1 THEN 0D WHEN 2 THEN double('-0.0') ELSE id END AS score",
        "nullif(id % 3, 0) AS code",
    )
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        profile_df = snapshot.profile_columns({"large": df, "empty": spark.range(0)})
        profile_df.explain()
        assert collect_sorted_rows(profile_df) == [
            ("empty", "id", 0, 0, 0),
            ("large", "code", 2_400_000, 800_000, 2),
            ("large", "id", 2_400_000, 0, 2_400_000),
            ("large", "score", 2_400_000, 0, 600_002),
            ("large", "text", 2_400_000, 600_000, 1_200_001),
        ]
    assert (
        re.findall(r"(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out) == ["3"] * 3
    )


def test_profiles_table_with_only_an_id_column(spark):
    assert collect_sorted_rows(
        snapshot.profile_columns({"ids": spark.range(300_000)})
    ) == [("ids", "id", 300_000, 0, 300_000)]


def test_repartition_and_aggregate_limits_keys_per_task(spark):
    df = spark.range(400_000).selectExpr(
        "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN 0 ELSE id END AS key"
    )
    aggregated_df = repartition_and_aggregate(
        df, "key", F.count("*").alias("copies"), rows_per_task=10_000
    )
    assert collect_sorted_rows(aggregated_df.groupBy("copies").count()) == [
        (1, 200_000),
        (100_000, 2),
    ]
    assert (
        max(
            key_count
            for _, key_count in aggregated_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        < 10_000
    )


def test_election_partitions_are_written_with_bounded_concurrent_writers(
    spark, tmp_path, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    max_writers_by_table = {}

    def write_table_spy(df, folder, name, *partition_by):
        max_writers_by_table[name] = int(spark.conf.get(conf_key))
        return write_table(df, folder, name, *partition_by)

    monkeypatch.setattr(snapshot, "write_table", write_table_spy)
    ballots = [(voter_id, f"election {voter_id % 40}") for voter_id in range(200)]
    snapshot.source_snapshot(
        spark, write_tables(tmp_path / "in", ballots=ballots), tmp_path / "out"
    )
    assert (
        1 < max_writers_by_table["ballots"] < 40
        and spark.conf.get(conf_key, None) is None
    )
    for election, expected in (
        (None, ballots),
        ("election 0", ballots[::40]),
        ("election 39", ballots[39::40]),
    ):
        stored_df = snapshot.open_snapshot(spark, tmp_path / "out", election)["ballots"]
        assert collect_sorted_rows(stored_df, "voter_id", "election_name") == expected
