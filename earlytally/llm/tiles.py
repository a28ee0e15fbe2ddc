"""Tiled self-join that co-locates nodes sharing a key, without creating a row per pair or a task per key.

A *family* is a cluster of likely similar nodes, partitioned into *cells* of bounded size. A *tile* is a pair of cells
that share a key, or a cell paired with itself. Any two nodes with a common key are therefore compared in exactly one
tile, in memory. Hot keys and large families are spread over many tiles to avoid skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlytally.operators.components import connected_components
from earlytally.session import get_shuffle_partitions
from earlytally.workspace import Store

CELL_NODES = 512
_CELL_BYTES = 4 * 2**20
_ROWS_PER_BATCH = 10_000


def find_shared_postings(
    store: Store, postings: DataFrame, id_col: str = "node"
) -> DataFrame:
    """Materialize the postings whose `key` has multiple distinct `id_col` values, adding the minimum as `lowest`."""
    keys = postings.groupBy("key").agg(
        F.min(id_col).alias("lowest"), F.max(id_col).alias("highest")
    )
    # Both sides of the join are plain table scans, which lets adaptive query execution (AQE) split skewed keys.
    return store(
        postings.join(store(keys.filter("lowest < highest").drop("highest")), "key")
    )


def assign_anchors(shared_postings: DataFrame) -> DataFrame:
    """Assign each node a `family`, identified by its anchor: the smallest node id it shares a key with."""
    return shared_postings.groupBy("node").agg(F.min("lowest").alias("family"))


def assign_tiles(
    store: Store, postings: DataFrame, families: DataFrame, cell_nodes: int = CELL_NODES
) -> DataFrame:
    """Assign nodes to the tiles of their cell, returning `(low, high, cell, node)` rows.

    Each cell has 64 hash buckets (*slots*). Only slots with a shared key are shuffled to a tile, so cells with little
    overlap are cheap to compare.

    `postings` has columns `(key, node, size, reach)`, where `reach` is the maximum `size` the node can match on that
    key. `families` has columns `(node, weight, family, settled)`. Nodes in a `settled` family are already known to be
    connected and are not compared with each other again.
    """
    cell_fraction = F.greatest(F.col("weight") / _CELL_BYTES, F.lit(1 / cell_nodes))
    cell_counts = store(
        families.groupBy("family", "settled").agg(
            F.ceil(F.sum(cell_fraction)).alias("parts")
        )
    )
    cell = F.xxhash64("family", "settled", F.pmod(F.xxhash64("node"), "parts"))
    family_key = F.struct("family", "settled")
    slot = F.expr("shiftleft(1L, pmod(hash(node), 64)) AS slot")
    cells = families.join(cell_counts, ["family", "settled"]).select(
        "node", family_key.alias("kin"), cell.alias("cell"), slot
    )
    cells = store(cells)

    aggs = (
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
        F.bit_or("slot").alias("slots"),
    )
    cell_keys = store(
        postings.join(cells, "node").groupBy("key", "kin", "cell").agg(*aggs)
    )
    key_families = store(
        cell_keys.select("key", F.col("kin").alias("other_kin")).distinct()
    )
    other = cell_keys.select(
        "key",
        *(
            F.col(name).alias(f"other_{name}")
            for name in ("kin", "cell", "size", "reach")
        ),
    )
    # Join at the family level first to avoid generating every pair of cells within a large settled family.
    family_pairs = cell_keys.join(key_families, "key").filter(
        "kin != other_kin OR NOT kin.settled"
    )
    cell_pairs = family_pairs.join(other, ["key", "other_kin"]).filter(
        "size <= other_reach AND other_size <= reach"
    )
    tile_key = F.least("cell", "other_cell").alias("low"), F.greatest(
        "cell", "other_cell"
    ).alias("high")
    tile_slots = cell_pairs.groupBy(*tile_key, "cell").agg(
        F.bit_or("slots").alias("slots")
    )
    return (
        tile_slots.join(cells, "cell")
        .filter("slots & slot != 0")
        .select("low", "high", "cell", "node")
    )


def compare_in_tiles(
    members: DataFrame,
    compare: Callable[[list[dict], int | None], Iterable[tuple]],
    columns: tuple[str, ...],
) -> DataFrame:
    """Apply `compare(nodes, split_index)` to each tile of `members` and return the integer rows it yields.

    For a two-cell tile, `compare` should compare `nodes[:split_index]` with `nodes[split_index:]`. For a single-cell
    tile, `split_index` is None and it should compare all pairs.
    """

    def compare_tile(
        tile_key: tuple[int, int], rows: Iterable[dict]
    ) -> Iterable[tuple]:
        nodes, (low, high) = list(rows), tile_key
        return compare(
            nodes, None if low == high else sum(node["cell"] == low for node in nodes)
        )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for i in range(0, len(batch), 256)
            for row in batch[i : i + 256].to_pylist()
        )
        results = chain.from_iterable(
            compare_tile(*tile) for tile in groupby(rows, itemgetter("low", "high"))
        )
        for chunk in batched(results, _ROWS_PER_BATCH):
            yield pa.record_batch(
                [pa.array(values, pa.int64()) for values in zip(*chunk)], columns
            )

    # Tiles are compute-heavy for their size, so set the partition count explicitly rather than leaving it to AQE.
    partitioned_df = members.repartition(
        get_shuffle_partitions(members.sparkSession), "low", "high"
    )
    sorted_df = partitioned_df.sortWithinPartitions("low", "high", "cell", "node")
    return sorted_df.mapInArrow(
        compare_partition, ", ".join(f"{name} bigint" for name in columns)
    )


def find_component_leaders(
    store: Store, edges: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return each `node` in edges `(a, b)` with its `first` from `nodes` and its component's minimum as `leader`."""
    labelled = store(
        connected_components(edges, store=store).join(
            nodes.select("node", "first"), "node"
        )
    )
    leaders = store(labelled.groupBy("component").agg(F.min("first").alias("leader")))
    return labelled.join(leaders, "component").select("node", "first", "leader")
