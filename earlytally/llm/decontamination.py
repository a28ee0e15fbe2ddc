"""Detect and remove benchmark contamination in a training corpus.

The benchmark's normalised word n-grams are broadcast as a hash set. Every document n-gram is looked up by hash, and
each match is verified against the n-gram text to rule out collisions. The corpus is only scanned, never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlytally.llm.arrays import (
    coverage_mask,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    row_sums,
)
from earlytally.llm.batches import with_batch_columns, text_slices
from earlytally.llm.columns import PassthroughColumns, columns_by_name
from earlytally.llm.steps import CheckpointStore
from earlytally.llm.words import NOT_ALPHANUMERIC, Words, remove_spans, window_hashes

_CONTAMINATION_SCHEMA = "n_words bigint, n_hit bigint, items array<string>, hit_spans array<struct<start: bigint, end: bigint>>"
_FILTER_BITS = 22


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    n: int = 13,
    min_share: float = 0.05,
    broadcast_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Return `docs` with `n_words`, `n_hit`, `items` (sorted matching item ids), `hit_spans` and `contaminated`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. Each `benchmark` row
    `(item_id, text)` is split into n-grams of `n` words; a shorter item is a single n-gram. A document word is a hit if
    a matching n-gram covers it. A document is contaminated if it has hits covering at least `min_share` of its words.

    The hash set's size is estimated before broadcasting. If it exceeds `broadcast_bytes`, it is split into shards of
    about that size, and the corpus is scanned once per shard.

    Null and empty texts have no words, and an empty benchmark matches nothing. An item with a null id produces hits but
    is not listed; duplicate items count once. Each document row gets its own result. Other columns pass through unless
    they share a name with an output column.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    ngrams = items.mapInArrow(
        lambda batches: _item_windows(batches, n),
        "hash bigint, size int, words binary, item string",
    )
    ngrams = ngrams.groupBy("hash", "size", "words").agg(
        F.collect_set("item").alias("items")
    )
    entry_bytes = (
        F.length("words")
        + F.octet_length(F.array_join("items", ""))
        + 4 * F.size("items")
        + 24
    )

    passthrough = PassthroughColumns(docs, "text")
    rows = passthrough.rows.withColumns(
        {
            "items": F.array().cast("array<string>"),
            "hit_words": F.array().cast("array<int>"),
        }
    )
    with CheckpointStore(docs.sparkSession, "decontamination") as checkpoints:
        ngrams = checkpoints.store(ngrams)
        num_shards = (
            ngrams.agg(F.sum(entry_bytes)).first()[0] or 0
        ) // broadcast_bytes + 1
        for shard in range(num_shards):
            if shard:
                rows = (
                    checkpoints.keep(rows)
                    if shard == num_shards - 1
                    else checkpoints.store(rows)
                )
            rows = _scan(
                rows,
                ngrams.filter(F.pmod("hash", F.lit(num_shards)) == shard).toArrow(),
            )

    rows = rows.withColumn(
        "contaminated", F.expr(f"n_hit > 0 AND n_hit >= {min_share:.12f} * n_words")
    )
    return passthrough.restore(
        rows, columns_by_name("n_words", "n_hit", "items", "hit_spans", "contaminated")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, n: int = 13, min_share: float = 0.05
) -> DataFrame:
    """Drop the rows of `docs` flagged by `find_contamination`, leaving the rest unchanged."""
    passthrough = PassthroughColumns(docs, "text")
    return passthrough.restore(
        find_contamination(passthrough.rows, benchmark, n, min_share).filter(
            "NOT contaminated"
        )
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, n: int = 13
) -> DataFrame:
    """Return all rows of `docs`, with the spans matched by `find_contamination` removed from `text`."""
    passthrough = PassthroughColumns(docs, "text")
    annotated = find_contamination(passthrough.rows, benchmark, n)
    return passthrough.restore(
        with_batch_columns(
            annotated,
            "text",
            "text string",
            lambda *batch: [remove_spans(*batch)],
            "hit_spans",
        )
    )


def _normalized_words(texts: pa.Array) -> Words:
    return Words(texts, NOT_ALPHANUMERIC, fold_case=True)


def _window_texts(words: Words, starts: np.ndarray, size: int) -> pa.Array:
    sizes = np.full(len(starts), size)
    return words.joined(concat_ranges(starts, sizes), sizes)


def _item_windows(
    batches: Iterator[pa.RecordBatch], n: int
) -> Iterator[pa.RecordBatch]:
    for items in (
        batch[chunk] for batch in batches for chunk in text_slices(batch["text"])
    ):
        words = _normalized_words(items["text"])
        hashes = words.hashes()
        sizes = np.minimum(words.counts, n)
        for size in np.unique(sizes[sizes > 0]).tolist():
            starts = (
                words.window_starts(n)
                if size == n
                else words.offsets[:-1][sizes == size]
            )
            yield pa.record_batch(
                {
                    "hash": window_hashes(hashes, size)[starts].view(np.int64),
                    "size": np.full(len(starts), size, np.int32),
                    "words": _window_texts(words, starts, size).cast(pa.binary()),
                    "item": items["item_id"].take(words.text_of(starts)),
                }
            )


def _items_by_row(
    rows: np.ndarray, entries: np.ndarray, items: pa.ListArray
) -> pa.Table:
    """Deduplicate (row, hash set entry) matches and explode them into (row, item) pairs."""
    unique_matches = np.unique(rows << 32 | entries)
    item_lists = items.take(unique_matches & (2**32 - 1))
    return pa.table(
        {
            "row": (unique_matches >> 32)[item_lists.value_parent_indices()],
            "item": item_lists.flatten(),
        }
    )


def _scan(rows: DataFrame, ngrams: pa.Table) -> DataFrame:
    """Match `rows` against `ngrams` and merge the hits into the existing `items` and `hit_words` columns."""
    ngrams = ngrams.sort_by("hash")
    benchmark_hashes = ngrams["hash"].to_numpy()
    # The prefilter rejects nearly all n-grams with a single memory access, before the binary search.
    prefilter = np.zeros(2**_FILTER_BITS, bool)
    prefilter[benchmark_hashes & (2**_FILTER_BITS - 1)] = True
    texts = ngrams["words"].combine_chunks().cast(pa.large_binary())
    items = ngrams["items"].combine_chunks()
    sizes = ngrams["size"].unique().to_pylist()
    hash_set = rows.sparkSession.sparkContext.broadcast(
        (benchmark_hashes, prefilter, texts, items)
    )

    def scan_batch(
        batch: pa.Array, previous_items: pa.ListArray, previous_hits: pa.ListArray
    ) -> list:
        benchmark_hashes, prefilter, texts, items = hash_set.value
        words = _normalized_words(batch)
        hashes = words.hashes()
        hit_mask = np.zeros(len(words), bool)
        hit_mask[
            words.offsets[previous_hits.value_parent_indices()]
            + previous_hits.flatten().to_numpy()
        ] = True
        item_matches = [
            pa.table(
                {
                    "row": previous_items.value_parent_indices(),
                    "item": previous_items.flatten(),
                }
            )
        ]
        for size in sizes:
            probe_hashes = window_hashes(hashes, size).view(np.int64)
            starts = np.flatnonzero(prefilter[probe_hashes & (2**_FILTER_BITS - 1)])
            starts = starts[starts + size <= words.offsets[words.text_of(starts) + 1]]
            left, right = (
                np.searchsorted(benchmark_hashes, probe_hashes[starts], side)
                for side in ("left", "right")
            )
            starts, entries = np.repeat(starts, right - left), concat_ranges(
                left, right - left
            )
            is_match = pc.equal(
                _window_texts(words, starts, size), texts.take(entries)
            ).to_numpy(zero_copy_only=False)
            starts, entries = starts[is_match], entries[is_match]
            hit_mask |= coverage_mask(starts, starts + size, len(words))
            item_matches.append(_items_by_row(words.text_of(starts), entries, items))

        pairs = (
            pa.concat_tables(item_matches)
            .group_by(["row", "item"], use_threads=False)
            .aggregate([])
        )
        pairs = pairs.sort_by([("row", "ascending"), ("item", "ascending")])
        item_offsets = np.searchsorted(
            pairs["row"].to_numpy(), np.arange(len(batch) + 1)
        )
        n_hit = row_sums(hit_mask, words.offsets)
        hit_words = list_array(
            sizes_to_offsets(n_hit),
            np.flatnonzero(hit_mask) - np.repeat(words.offsets[:-1], n_hit),
        )
        return [
            words.counts,
            n_hit,
            list_array(item_offsets, pairs["item"].combine_chunks()),
            words.spans(hit_mask),
            hit_words,
        ]

    return with_batch_columns(
        rows,
        "text",
        f"{_CONTAMINATION_SCHEMA}, hit_words array<int>",
        scan_batch,
        "items",
        "hit_words",
    )
