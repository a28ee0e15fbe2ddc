"""Exact top-k maximum inner product search over integer-valued vectors.

Based on Li, Chan, Yiu and Mamoulis, "FEXIPRO: fast and exact inner product retrieval" (2017). Items are scanned by
descending norm, so a query terminates early once no remaining item can beat its k-th score. In the items' SVD basis,
the leading dimensions dominate the inner product and Cauchy-Schwarz bounds the rest, so most candidates are pruned
without computing the full product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earlytally.llm.arrays import sizes_to_offsets, sizes_to_row_indices, concat_ranges
from earlytally.session import get_shuffle_partitions

_HEAD_ENERGY = 0.8
_BANDS_PER_DOUBLING = 8
_LONGEST_ITEMS = 2_048
_QUERIES_AT_ONCE = 512
_FIRST_STRIP = 16
_WIDEST_STRIP = 2_048
_PAIRS_AT_ONCE = 8_192
# Pad every bound by this fraction of the product of the norms, so rounding error in the rotation never prunes a tie.
_TOLERANCE = 1e-9
_MAX_SCORE = 2**63 - 1


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component to `floor(scale * x)`, as a double. Null and non-finite components are unchanged."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(
            F.abs(scaled) < 2.0**53, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame, items: DataFrame, k: int = 5, block_bytes: int = 32 * 2**20
) -> DataFrame:
    """Return the top `k` items per query as `(query_id, rank, vec_id, score)`, breaking ties by smallest id.

    Both inputs have columns `(vec_id, vector)` with integer-valued components, as produced by `quantize`. Neither is
    broadcast: they are cogrouped in blocks of about `block_bytes`, and a query is only sent to blocks whose item norms
    are large enough to reach its top k.

    Items with the same id as the query are excluded. Rows with a null id, a null vector, or a null or non-finite
    component are dropped. Short vectors are zero-padded. Duplicate items are separate candidates, while query rows are
    deduplicated. Scores that overflow 64 bits are clamped. Other columns are ignored.
    """
    queries = _filter_valid_vectors(queries).distinct()
    items = _filter_valid_vectors(items)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    items = items.withColumn("norm", norm).withColumn(
        "band", F.floor(_BANDS_PER_DOUBLING * F.log2(F.col("norm") + 1))
    )
    search = _Search.for_items(items, k)

    # Safe to collect: bands are log-scale norm buckets, so there are only a few thousand even for the largest doubles.
    bands = (
        items.groupBy("band")
        .agg(F.count("*").alias("rows"), F.max("norm").alias("norm"))
        .collect()
    )
    bands.sort(reverse=True)
    block_rows = max(block_bytes // (8 * len(search.rotation)), 1)
    n_query_blocks = math.ceil(max(queries.count(), 1) / block_rows)
    rows_per_task = (
        sum(band.rows for band in bands)
        * n_query_blocks
        // get_shuffle_partitions(items.sparkSession)
    )
    splits = [
        math.ceil(band.rows / min(block_rows, rows_per_task + 1)) for band in bands
    ]
    band_offsets = sizes_to_offsets(splits)
    band_norms = np.array([band.norm for band in bands])

    top_norm_items = (
        items.orderBy(F.desc("norm"), "vec_id")
        .limit(min(_LONGEST_ITEMS, block_rows))
        .toArrow()
    )

    def add_pruning_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Add each query's k-th score among the top-norm items (`floor`) and how many `blocks` could reach it."""
        for batch in batches:
            thresholds = np.full(len(batch), -np.inf)
            query_idx, rank, _, score = search.best(
                pa.table(batch), thresholds, top_norm_items
            )
            thresholds[query_idx[rank == k - 1]] = score[rank == k - 1]
            upper_bounds = np.outer(
                np.linalg.norm(_to_matrix(batch["vector"]), axis=1), band_norms
            ) * (1 + _TOLERANCE)
            n_blocks = band_offsets[(upper_bounds >= thresholds[:, None]).sum(axis=1)]
            yield batch.append_column("floor", pa.array(thresholds)).append_column(
                "blocks", pa.array(n_blocks)
            )

    def search_tile(asking: pa.Table, offered: pa.Table) -> pa.Table:
        query_idx, _, vec_id, score = search.best(
            asking, asking["floor"].to_numpy(), offered
        )
        query_keys = (
            asking.select(["vec_id", "version"])
            .take(query_idx)
            .rename_columns(["query_id", "version"])
        )
        return query_keys.append_column("vec_id", pa.array(vec_id)).append_column(
            "score", pa.array(score)
        )

    bounded = queries.mapInArrow(
        add_pruning_bounds,
        "vec_id bigint, vector array<double>, floor double, blocks bigint",
    )
    query_block = F.pmod(F.xxhash64("vec_id", "vector"), n_query_blocks)
    query_df = bounded.filter("blocks > 0").withColumns(
        {"version": F.xxhash64("vector"), "row": query_block}
    )
    query_df = query_df.withColumn(
        "column", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )

    band = (
        F.array_position(
            F.lit([band.band for band in bands]).cast("array<bigint>"), F.col("band")
        ).cast("int")
        - 1
    )
    start, count = (
        F.get(F.lit(values).cast("array<bigint>"), band)
        for values in (band_offsets.tolist(), splits)
    )
    item_df = items.select(
        "vec_id",
        "vector",
        (start + F.pmod(F.xxhash64("vec_id", "vector"), count)).alias("column"),
    )
    item_df = item_df.withColumn(
        "row", F.explode(F.sequence(F.lit(0), F.lit(n_query_blocks - 1).cast("long")))
    )

    tiles = query_df.groupBy("row", "column").cogroup(item_df.groupBy("row", "column"))
    candidates = tiles.applyInArrow(
        search_tile, "query_id bigint, version bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id", "version").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    return rows.filter(F.isnotnull("vec_id") & is_finite)


def _to_matrix(vectors: pa.ListArray, min_dims: int = 1) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to at least `min_dims` columns."""
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=min_dims)))
    matrix[sizes_to_row_indices(sizes), concat_ranges(0, sizes)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


@dataclass(frozen=True)
class _Search:
    """In-memory top-k search with pruning.

    `rotation` holds the items' right singular vectors. The first `head` rotated dimensions are multiplied for every
    scanned pair.
    """

    rotation: np.ndarray
    head: int
    k: int

    @classmethod
    def for_items(cls, items: DataFrame, k: int) -> _Search:
        """Build a search from the eigendecomposition of the items' Gram matrix (one entry per pair of dimensions)."""

        def compute_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            gram = np.zeros((1, 1))
            for batch in batches:
                matrix = _to_matrix(batch["vector"], len(gram))
                gram = (
                    np.pad(gram, (0, matrix.shape[1] - len(gram))) + matrix.T @ matrix
                )
            i, j = np.tril_indices(len(gram))
            yield pa.record_batch({"i": i, "j": j, "product": gram[i, j]})

        partial = items.select("vector").mapInArrow(
            compute_gram, "i bigint, j bigint, product double"
        )
        i, j, products = (
            column.to_numpy()
            for column in partial.groupBy("i", "j").sum("product").toArrow().columns
        )
        lower_triangle = np.zeros((i.max(initial=0) + 1,) * 2)
        lower_triangle[i, j] = products
        eigenvalues, eigenvectors = np.linalg.eigh(lower_triangle)
        head_dims = (
            np.searchsorted(
                np.cumsum(eigenvalues[::-1]), _HEAD_ENERGY * eigenvalues.sum()
            )
            + 1
        )
        return cls(eigenvectors[:, ::-1], int(head_dims), k)

    def best(
        self, queries: pa.Table, thresholds: np.ndarray, items: pa.Table
    ) -> np.ndarray:
        """Return the query index, zero-based rank, item id and score of the top-k items that meet `thresholds`."""
        item_vectors = _Vectors(items, self)
        norm_order = np.argsort(-item_vectors.norms)
        results = [np.zeros((4, 0), np.int64)]
        for start in range(0, len(queries), _QUERIES_AT_ONCE):
            chunk = slice(start, start + _QUERIES_AT_ONCE)
            results.append(
                self._scan(
                    _Vectors(queries[chunk], self),
                    thresholds[chunk].copy(),
                    item_vectors,
                    norm_order,
                )
            )
            results[-1][0] += start
        return np.concatenate(results, axis=1)

    def _scan(
        self,
        queries: _Vectors,
        thresholds: np.ndarray,
        items: _Vectors,
        norm_order: np.ndarray,
    ) -> np.ndarray:
        query, rank, vec_id, score = np.zeros((4, 0), np.int64)
        start, width = 0, _FIRST_STRIP
        while start < len(norm_order):
            strip = norm_order[start : start + width]
            upper_bounds = queries.norms * items.norms[strip[0]]
            cutoffs = thresholds - _TOLERANCE * upper_bounds
            active = np.flatnonzero(upper_bounds >= cutoffs)
            if not len(active):
                break
            query_idx, item_idx = np.nonzero(
                queries.bounds[active] @ items.bounds[strip].T >= cutoffs[active, None]
            )
            query_idx = active[query_idx]
            item_idx = strip[item_idx]
            exact_scores = _exact_products(queries, query_idx, items, item_idx)
            eligible = (exact_scores >= thresholds[query_idx]) & (
                queries.ids[query_idx] != items.ids[item_idx]
            )

            query = np.append(query, query_idx[eligible])
            vec_id = np.append(vec_id, items.ids[item_idx[eligible]])
            score = np.append(score, exact_scores[eligible])
            order = np.lexsort((vec_id, -score, query))
            rank = concat_ranges(0, np.bincount(query))
            order = order[rank < self.k]
            rank = rank[rank < self.k]
            query = query[order]
            vec_id = vec_id[order]
            score = score[order]
            thresholds[query[rank == self.k - 1]] = score[rank == self.k - 1]
            start = start + width
            width = min(2 * width, _WIDEST_STRIP)
        return np.stack((query, rank, vec_id, score))


class _Vectors:
    """A block of vectors prepared for pruning.

    Each row of `bounds` holds the leading rotated dimensions and the residual norm. The dot product of two such rows is
    an upper bound on the exact inner product.
    """

    def __init__(self, rows: pa.Table, search: _Search):
        self.ids = rows["vec_id"].to_numpy()
        self.exact = _to_matrix(rows["vector"].combine_chunks(), len(search.rotation))[
            :, : len(search.rotation)
        ]
        self.norms = np.linalg.norm(self.exact, axis=1)
        rotated = self.exact @ search.rotation
        self.bounds = np.column_stack(
            (
                rotated[:, : search.head],
                np.linalg.norm(rotated[:, search.head :], axis=1),
            )
        )


def _exact_products(
    queries: _Vectors, asking: np.ndarray, items: _Vectors, offered: np.ndarray
) -> np.ndarray:
    """Compute exact inner products for pairs of query indices (`asking`) and item indices (`offered`).

    Doubles represent every partial sum exactly when the product of the norms is small. Other pairs fall back to
    Python's arbitrary-precision integers.
    """
    products = np.zeros(len(asking), np.int64)
    fits_double = queries.norms[asking] * items.norms[offered] < 2.0**52
    for pairs in np.array_split(
        np.flatnonzero(fits_double), len(asking) // _PAIRS_AT_ONCE + 1
    ):
        products[pairs] = np.einsum(
            "pd,pd->p", queries.exact[asking[pairs]], items.exact[offered[pairs]]
        )
    for pair in np.flatnonzero(~fits_double):
        product = sum(
            int(x) * int(y)
            for x, y in zip(queries.exact[asking[pair]], items.exact[offered[pair]])
        )
        products[pair] = max(-_MAX_SCORE, min(product, _MAX_SCORE))
    return products
