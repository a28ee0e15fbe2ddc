"""Exact substring deduplication across documents, with a count-min sketch as a prefilter.

The first pass merges per-block counts into a count-min sketch (Cormode and Muthukrishnan, 2005). The sketch is sharded,
so it scales with the corpus and is never collected on one machine. The second pass groups only the windows estimated
to be duplicates. The sketch can only overestimate, so there are no false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earlytally.llm.arrays import coverage_mask, hash64, row_sums, run_starts
from earlytally.llm.columns import PassthroughColumns, columns_by_name
from earlytally.llm.key_counts import (
    BLOCK_BYTES,
    BYTES_PER_WORD,
    KeyCounts,
    DuplicateCounts,
    assign_blocks,
    total_bytes,
)
from earlytally.llm.steps import CheckpointStore
from earlytally.llm.words import Words, remove_spans, window_hashes

_GROUP_SCHEMA = "high bigint, low bigint, first_id bigint, block bigint, number int"
_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start: bigint, end: bigint>>"
_MAX_ID = 2**63 - 1


@dataclass(frozen=True)
class CountMin:
    """A count-min sketch shard with `depth` rows, each with `cells_per_key` counters per key received from the blocks.

    With the defaults, about 1.5 in 1,000 unique windows are false positives.
    """

    depth: int = 3
    cells_per_key: int = 8

    def estimates(self, probes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Merge the sparse per-block sketches and estimate each probe's count as the minimum of its counters."""
        width = np.uint64(len(probes) * self.cells_per_key)
        counts = np.minimum(counts, 2)
        estimates = np.full(len(probes), 2, np.uint32)
        for row in range(self.depth):
            cells = (hash64(probes + np.uint64(row << 32)) % width).view(np.int64)
            counters = np.zeros(width, np.uint32)
            np.add.at(counters, cells, counts)
            np.minimum(estimates, counters[cells], out=estimates)
        return estimates


def drop_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    sketch: CountMin = CountMin(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove duplicate passages from `text` and add `n_words`, `n_removed` and `removed_spans` (in code points).

    A word is removed if it is part of a sequence of `window` words that also occurs in a document with a smaller
    `doc_id`. Words are split on ASCII whitespace and are not normalized. Windows are compared by 128-bit fingerprint,
    always computed on the original texts.

    Null, empty and short texts are unchanged. Duplicates within a document, or between rows with the same id, are kept,
    so duplicate rows get the same result. Null ids sort last. Other columns pass through unless their names collide
    with an output column.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    other_cols = [name for name in passthrough.columns if name != "text"]
    added_cols = ["n_words", "n_removed", "removed_spans"]

    def hash_windows(texts: pa.Array) -> np.ndarray:
        words = Words(texts)
        return window_hashes(words.hashes(), window)[words.window_starts(window)]

    def group_candidates(
        block: pa.RecordBatch, duplicate_counts: DuplicateCounts
    ) -> pa.Table:
        return _CandidateWindows(block, duplicate_counts, window).groups(
            block["block"][0]
        )

    def dedup(
        block: pa.RecordBatch,
        duplicate_counts: DuplicateCounts,
        duplicate_groups: np.ndarray,
    ) -> pa.Table:
        candidates = _CandidateWindows(block, duplicate_counts, window)
        words = candidates.words
        starts = candidates.repeating(duplicate_groups)
        removed = coverage_mask(starts, starts + window, len(words))
        spans = words.spans(removed)
        results = [
            remove_spans(block["text"], spans),
            words.counts,
            row_sums(removed, words.offsets),
            spans,
        ]
        return pa.table(
            [*block.select(other_cols).columns, *results],
            [*other_cols, "text", *added_cols],
        )

    df = passthrough.rows.withColumn(
        "order", F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    )
    with CheckpointStore(docs.sparkSession, "substring-dedup") as checkpoints:
        blocks = checkpoints.store(assign_blocks(df, block_bytes))
        size_bytes = total_bytes(blocks)
        store = checkpoints.narrow_store(size_bytes)
        counts = KeyCounts(
            store, blocks, hash_windows, size_bytes // BYTES_PER_WORD, sketch.estimates
        )

        # Each block emits one row per distinct window, which limits skew even if a passage occurs in every document.
        groups = counts.apply(group_candidates, _GROUP_SCHEMA)
        groups = groups.withColumn(
            "earliest", F.min("first_id").over(Window.partitionBy("high", "low"))
        )
        duplicates = (
            groups.filter("first_id > earliest")
            .groupBy("block")
            .agg(F.collect_list("number").alias("note"))
        )
        schema = f"{blocks.select(other_cols).schema.toDDL()}, {_RESULT_SCHEMA}"
        return passthrough.restore(
            checkpoints.keep(counts.apply(dedup, schema, store(duplicates))),
            columns_by_name(*added_cols),
        )


class _CandidateWindows:
    """The windows in one block that the sketch flags as possible duplicates, grouped by fingerprint."""

    def __init__(
        self, block: pa.RecordBatch, duplicate_counts: DuplicateCounts, window: int
    ):
        self.words = Words(block["text"])
        starts = self.words.window_starts(window)
        high = window_hashes(self.words.hashes(), window)[starts]
        is_candidate = duplicate_counts.of(high) > 1
        starts = starts[is_candidate]
        high = high[is_candidate]
        low = window_hashes(self.words.hashes(seed=1), window)[starts]

        order = np.lexsort((low, high))
        is_group_start = run_starts(high[order], low[order])
        self._starts = starts[order]
        self._group = np.cumsum(is_group_start) - 1
        self._ids = block["order"].to_numpy()[self.words.text_of(starts)][order]
        self._high = high[order[is_group_start]].view(np.int64)
        self._low = low[order[is_group_start]].view(np.int64)
        self._first_id = np.minimum.reduceat(self._ids, np.flatnonzero(is_group_start))

    def groups(self, block_id: pa.Scalar) -> pa.Table:
        group_ids = np.arange(len(self._high), dtype=np.int32)
        columns = [
            self._high,
            self._low,
            self._first_id,
            pa.repeat(block_id, len(group_ids)),
            group_ids,
        ]
        return pa.table(columns, ["high", "low", "first_id", "block", "number"])

    def repeating(self, duplicate_groups: np.ndarray) -> np.ndarray:
        """Return the start indices of windows that also occur in an earlier document, in any block.

        `duplicate_groups` lists the groups whose earliest occurrence is in another block.
        """
        seen_in_other_block = np.zeros(len(self._first_id), bool)
        seen_in_other_block[duplicate_groups] = True
        return self._starts[
            seen_in_other_block[self._group] | (self._ids > self._first_id[self._group])
        ]
