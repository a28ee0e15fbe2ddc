"""Compare the general-purpose operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from earlytally.operators.components import connected_components
from earlytally.operators.counting import fill_gaps
from earlytally.operators.joins import find_skewed_keys, salted_left_join
from earlytally.operators.ranking import number_rows
from earlytally.operators.similarity import fuzzy_match_names
from tests.brute_force import find_components, nearest_name
from tests.support import in_order, collect_sorted_rows, spark_settings

NO_COALESCE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def groups(labels_df) -> set[frozenset]:
    nodes_by_label = defaultdict(set)
    for node, label in labels_df.collect():
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame: a third of the rows are exact duplicates with key 7, and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN NULL ELSE id END"
    return spark.range(900_000, numPartitions=48).selectExpr(
        f"{key_expr} AS key", f"{key_expr} % 5 AS value"
    )


def test_detects_skewed_keys(spark, lopsided):
    assert find_skewed_keys(lopsided, "key") == [7, None]
    assert find_skewed_keys(spark.range(900_000), "id") == []
    assert (
        find_skewed_keys(
            spark.range(9_000_000).selectExpr("IF(id % 100 = 0, 7, id) AS key"), "key"
        )
        == []
    )


def test_skew_detection_does_not_cap_key_count(spark):
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        assert (
            len(
                find_skewed_keys(
                    spark.range(66_000_000).selectExpr("id % 1100 AS key"), "key"
                )
            )
            == 1100
        )


@pytest.mark.parametrize("crowded_left", [[], [7, 8, None]])
def test_salted_join_matches_unsalted_join(spark, lopsided, crowded_left):
    left_df = spark.createDataFrame(
        list(zip([7, 7, 8, 8, -1, None], "abccde")), "key bigint, name string"
    )
    salted_df = salted_left_join(left_df, lopsided, "key", crowded_left, [7, None])
    expected_df = left_df.join(lopsided, "key", "left")
    assert salted_df.columns == expected_df.columns
    assert collect_sorted_rows(
        salted_df.groupBy(*salted_df.columns).count()
    ) == collect_sorted_rows(expected_df.groupBy(*expected_df.columns).count())


def test_salted_join_distributes_duplicates_across_partitions(spark, lopsided):
    with spark_settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        joined_df = salted_left_join(
            spark.range(1000).toDF("key"), lopsided, "key", crowded_right=[7]
        )
        rows_per_task = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(rows_per_task) < 0.35 * sum(rows_per_task)


def test_rows_are_numbered_across_range_partitions(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice(["large"] * 8 + ["small", None]), rng.randrange(5), row_id)
        for row_id in range(3000)
    ]
    group_sizes = Counter(row[0] for row in rows)
    row_numbers = Counter()
    expected = []
    for row in sorted(rows, key=lambda row: (-row[1], row[2])):
        row_numbers[row[0]] += 1
        expected.append((*row, row_numbers[row[0]], group_sizes[row[0]]))
    with spark_settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        df = spark.createDataFrame(rows, "team string, points int, id int")
        assert collect_sorted_rows(
            number_rows(df, ["team"], [F.desc("points"), "id"])
        ) == in_order(expected)


def test_fills_leading_trailing_and_interior_gaps(spark):
    series_df = spark.createDataFrame(
        [("a", 1, 5), ("a", 3, 6), (None, 4, 7)], "name string, step int, amount int"
    )
    filled_rows = collect_sorted_rows(fill_gaps(series_df, ["name"], "step", 0, 4))
    assert [amount for _, _, amount in filled_rows] == [0, 0, 0, 0, 7, 0, 5, 0, 6, 0]


@pytest.mark.parametrize("edges_per_chunk", [4, 1_000_000])
def test_connected_components(spark, edges_per_chunk):
    rng = random.Random(5)
    chain_edges = [(node, node + 1) for node in range(150)]
    star_edges = [(-(2**63), node) for node in range(1000, 1100)]
    random_edges = [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    edges = rng.sample(
        chain_edges + star_edges + random_edges + [(2**63 - 1, 2**63 - 2)] * 2, 372
    )
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        labels_df = connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint"), edges_per_chunk
        )
    assert groups(labels_df) == find_components(edges)


def test_connected_components_over_many_iterations(spark):
    edges_df = spark.range(3000).selectExpr("id AS a", "id + 1 AS b")
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert groups(connected_components(edges_df, edges_per_chunk=1)) == {
            frozenset(range(3001))
        }


@pytest.mark.parametrize("max_distance", [0, 2, 3])
def test_fuzzy_match_names(spark, max_distance):
    rng = random.Random(13)

    def generate_names(count):
        return sorted(
            {
                "".join(rng.choices("abcÉé \U0001f5f3", k=rng.randrange(10)))
                for _ in range(count)
            }
        )

    query_names = generate_names(400)
    reference_names = generate_names(60)
    dfs = [
        spark.createDataFrame([(name,) for name in [*names, None]], "name string")
        for names in (query_names, reference_names)
    ]
    expected = [
        (name, *nearest_name(name, reference_names, max_distance))
        for name in query_names
    ]
    assert collect_sorted_rows(fuzzy_match_names(*dfs, "name", max_distance)) == [
        row for row in expected if row[1] is not None
    ]
