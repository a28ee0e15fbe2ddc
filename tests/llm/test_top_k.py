import numpy as np
import pyarrow as pa

from earlytally.llm import top_k
from earlytally.llm.top_k import top_inner_products
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_rows

SCHEMA = "vec_id bigint, vector array<double>"


def generate_vectors(count: int) -> np.ndarray:
    """Generate vectors with varying norms near a low-dimensional subspace to mimic trained embeddings."""
    rng = np.random.default_rng(0)
    rotated = (
        rng.normal(size=(count, 24))
        * 0.7 ** np.arange(24)
        @ np.linalg.qr(rng.normal(size=(24, 24)))[0]
    )
    return np.floor(60 * rotated * rng.lognormal(0, 0.5, (count, 1)))


def test_matches_brute_force_with_many_blocks_and_duplicate_vectors(spark):
    vectors = generate_vectors(900)
    vectors[::3] = 3 * vectors[0]
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    expected = []
    for query in range(0, 900, 7):
        top_matches = sorted(
            (-int(score), item)
            for item, score in enumerate(vectors @ vectors[query])
            if item != query
        )[:4]
        expected += [
            (query, rank, item, -score)
            for rank, (score, item) in enumerate(top_matches, 1)
        ]
    assert (
        collect_sorted_rows(
            top_inner_products(
                vectors_df.filter("vec_id % 7 = 0"), vectors_df, k=4, block_bytes=10_000
            )
        )
        == expected
    )


def test_bounds_prune_most_exact_inner_products(monkeypatch):
    vectors = generate_vectors(20_000)
    product_counts = []
    exact_products = top_k._exact_products
    monkeypatch.setattr(
        top_k,
        "_exact_products",
        lambda *args: product_counts.append(len(args[1])) or exact_products(*args),
    )
    table = pa.table({"vec_id": np.arange(len(vectors)), "vector": list(vectors)})
    search = top_k._Search(
        np.linalg.svd(vectors, full_matrices=False)[2].T, head=4, k=5
    )
    search.best(table[:100], np.full(100, -np.inf), table)
    assert sum(product_counts) < 0.02 * 100 * len(vectors)


def test_handles_edge_case_rows(spark):
    items = [
        (1, [1.0, 1.0]),
        (2, [-3.0]),
        (2, [-3.0]),
        (3, []),
        (4, [2.0**60, 1.0]),
        (5, [1e30, 0.0]),
        (6, None),
    ]
    items = with_conflicting_columns(
        spark.createDataFrame(items, SCHEMA), "norm", "rank", "score"
    )
    queries = spark.createDataFrame(
        [(1, [1.0, 1.0, 7.0])] * 2 + [(None, [1.0])], SCHEMA
    )
    assert collect_sorted_rows(top_inner_products(queries, items, k=9)) == [
        (1, 1, 5, 2**63 - 1),
        (1, 2, 4, 2**60 + 1),
        (1, 3, 3, 0),
        (1, 4, 2, -3),
        (1, 5, 2, -3),
    ]
    assert top_inner_products(queries, items.limit(0)).collect() == []
