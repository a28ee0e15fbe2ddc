"""Count hashed keys, such as shingles, across a corpus and join the counts back to the source texts.

A corpus has about as many keys as words, far too many to store one per row or to broadcast. Instead, texts are grouped
into *blocks* of bounded size and the key space is partitioned into *shards*; both grow in number with the corpus. Each
block pre-aggregates its keys and sends one packed row per shard, at about four bytes per key. Each shard sums the
partial counts and returns to each block the totals for that block's keys that occur more than once. A key is shuffled
once per block, regardless of its frequency.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlytally.llm.arrays import (
    lookup_sorted,
    sizes_to_offsets,
    pack_rows,
    run_starts,
    slices_by_weight,
    unpack_rows,
)
from earlytally.llm.batches import estimate_row_bytes
from earlytally.session import get_shuffle_partitions
from earlytally.workspace import Store

BLOCK_BYTES = 4 * 2**20
# Deliberately low, so that word counts tend to be overestimated.
BYTES_PER_WORD = 4
_KEYS_PER_SHARD = 2_000_000
_MESSAGE_SCHEMA = "shard bigint, block bigint, probes binary, counts binary"


@dataclass(frozen=True)
class DuplicateCounts:
    """One block's sorted probes that occur more than once in the corpus, with their corpus-wide counts."""

    shards: int
    probes: np.ndarray
    counts: np.ndarray

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's corpus-wide count. Counts are never underestimated and are consistent across blocks."""
        return lookup_sorted(
            self.probes, self.counts, to_probes(keys, self.shards), default=1
        )


def assign_blocks(df: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add a `node` id, a `weight` (estimated size of `text` in bytes) and a `block` id to each row.

    Materialize the result to make the ids stable.
    """

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = estimate_row_bytes(batch["text"])
            for block_slice in slices_by_weight(weights, block_bytes):
                block = batch[block_slice].append_column(
                    "weight", pa.array(weights[block_slice])
                )
                yield block.append_column(
                    "block", pa.repeat(block["node"][0], len(block))
                )

    indexed = df.withColumn("node", F.monotonically_increasing_id())
    return indexed.mapInArrow(
        split_into_blocks, f"{indexed.schema.toDDL()}, weight bigint, block bigint"
    )


def total_bytes(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("weight")).first()[0] or 0


def exact_totals(probes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum `counts` by probe and return the total for each input entry."""
    group_ids = np.unique(probes, return_inverse=True)[1]
    return np.bincount(group_ids, counts)[group_ids]


class KeyCounts:
    """Corpus-wide counts of the 64-bit keys that `extract_keys` returns for the texts in materialized `blocks`.

    `expected_keys` is an estimated total that determines the number of shards. `aggregate_counts` combines the partial
    counts within a shard.
    """

    def __init__(
        self,
        store: Store,
        blocks: DataFrame,
        extract_keys: Callable[[pa.Array], np.ndarray],
        expected_keys: int,
        aggregate_counts: Callable[[np.ndarray, np.ndarray], np.ndarray] = exact_totals,
    ):
        num_shards = shard_count(blocks.sparkSession, expected_keys)

        def count_block_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row_block_ids = batch["block"].to_numpy()
                bounds = [*np.flatnonzero(run_starts(row_block_ids)), len(batch)]
                for start, end in zip(bounds, bounds[1:]):
                    probes, counts = np.unique(
                        to_probes(extract_keys(batch["text"][start:end]), num_shards),
                        return_counts=True,
                    )
                    shard_starts = np.flatnonzero(run_starts(probes >> 32))
                    block_ids = np.full(len(shard_starts), row_block_ids[start])
                    yield _pack_messages(
                        probes[shard_starts] >> 32,
                        block_ids,
                        np.append(shard_starts, len(probes)),
                        probes,
                        counts,
                    )

        def aggregate_shard(messages: pa.Table) -> pa.Table:
            sizes, probes, counts = _unpack_messages(messages)
            totals = aggregate_counts(probes, counts)
            is_duplicate = totals > 1
            offsets = sizes_to_offsets(is_duplicate)[sizes_to_offsets(sizes)]
            shard_ids = messages["shard"].to_numpy()
            block_ids = messages["block"].to_numpy()
            responses = _pack_messages(
                shard_ids,
                block_ids,
                offsets,
                probes[is_duplicate],
                totals[is_duplicate],
            )
            return pa.table(responses).filter(np.diff(offsets) > 0)

        partial_counts = blocks.select("block", "text").mapInArrow(
            count_block_keys, _MESSAGE_SCHEMA
        )
        self._answers = store(
            partial_counts.groupBy("shard").applyInArrow(
                aggregate_shard, _MESSAGE_SCHEMA
            )
        )
        self._blocks, self._shards = blocks, num_shards

    def apply(
        self,
        func: Callable[..., pa.Table],
        schema: str,
        block_metadata: DataFrame | None = None,
    ) -> DataFrame:
        """Call `func(rows, duplicate_counts)` on each block, with rows sorted by `node`, and union the results.

        If given, `block_metadata` has one row per `block`, whose `note` array is passed as a third argument.
        """
        num_shards = self._shards
        has_metadata = block_metadata is not None

        def process_block(rows: pa.Table, messages: pa.Table) -> pa.Table:
            responses = messages.filter(messages["shard"].is_valid()).sort_by("shard")
            sizes, probes, counts = _unpack_messages(responses)
            probes = (
                np.repeat(responses["shard"].to_numpy().astype(np.uint64), sizes) << 32
                | probes
            )
            order = np.argsort(probes, kind="stable")
            extra_args = (
                [messages["note"].combine_chunks().flatten().to_numpy()]
                if has_metadata
                else []
            )
            block = rows.sort_by("node").combine_chunks().to_batches()[0]
            return func(
                block,
                DuplicateCounts(num_shards, probes[order], counts[order]),
                *extra_args,
            )

        messages = (
            self._answers.unionByName(block_metadata, allowMissingColumns=True)
            if has_metadata
            else self._answers
        )
        return (
            self._blocks.groupBy("block")
            .cogroup(messages.groupBy("block"))
            .applyInArrow(process_block, schema)
        )


def shard_count(spark: SparkSession, expected_keys: int) -> int:
    """Return a shard count high enough to keep per-shard memory low and hash-partition shards evenly across tasks."""
    return max(4 * get_shuffle_partitions(spark), expected_keys // _KEYS_PER_SHARD)


def to_probes(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Encode each key as a probe: its shard id in the high 32 bits and its within-shard fingerprint in the low 32."""
    return ((keys >> 32) * np.uint64(num_shards)) >> 32 << 32 | keys & np.uint64(
        2**32 - 1
    )


def _pack_messages(
    shard_ids: np.ndarray,
    block_ids: np.ndarray,
    offsets: np.ndarray,
    probes: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    packed_columns = (
        pack_rows(values.astype(np.uint32), offsets)
        for values in (probes, np.minimum(counts, 2**32 - 1))
    )
    return pa.record_batch(
        [shard_ids.astype(np.int64), block_ids, *packed_columns],
        ["shard", "block", "probes", "counts"],
    )


def _unpack_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = pc.binary_length(messages["probes"]).to_numpy() // 4
    return (
        sizes,
        unpack_rows(messages["probes"], np.uint32),
        unpack_rows(messages["counts"], np.uint32),
    )
