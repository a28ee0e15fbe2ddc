"""An exact self-join of documents on the Jaccard similarity of their word n-grams.

Based on Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection" (2008). With every set
sorted by corpus frequency, rarest first, two similar sets must share an n-gram in their short prefixes. Those n-grams
are the join keys, and each candidate pair that passes the length, positional and suffix filters is verified once.

A large cluster of near duplicates would generate a quadratic number of pairs. To avoid this, each text is first
compared with one anchor, and texts close enough to the same anchor are grouped without pairwise comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earlytally.llm import tiles
from earlytally.llm.arrays import (
    list_array,
    hash64,
    sizes_to_offsets,
    sizes_to_row_indices,
    concat_ranges,
    row_sums,
)
from earlytally.llm.batches import with_batch_columns
from earlytally.llm.columns import PassthroughColumns
from earlytally.llm.expressions import digest
from earlytally.llm.key_counts import (
    BYTES_PER_WORD,
    KeyCounts,
    DuplicateCounts,
    assign_blocks,
    total_bytes,
)
from earlytally.llm.steps import CheckpointStore
from earlytally.llm.words import Words, has_words, window_hashes
from earlytally.workspace import Store

# `common` holds the n-grams shared with other texts, rarest first; `prefix` holds the subset within the prefix.
_SHINGLE_SET_SCHEMA = (
    "node bigint, size bigint, prefix array<bigint>, common binary, frequencies binary"
)
_SUFFIX_PARTS = 4


def similar_documents(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.75,
    cell_nodes: int = tiles.CELL_NODES,
) -> DataFrame:
    """Return `docs` with `n_shingles`, `n_links` and `component_id`, the smallest `doc_id` in the connected component.

    A document's shingle set holds the distinct word n-grams of its `text`, with A to Z lower-cased; a text of fewer
    than `n` words is one n-gram. Two rows are linked when the Jaccard similarity of their sets is at least `threshold`.
    N-grams are compared by 64-bit hash. Texts are deduplicated before the join and links are counted, not listed, so
    the output does not grow with the number of pairs.

    A null or blank text has an empty set and no links. Every row is a document: duplicate rows link to each other, and
    rows that share an id are evaluated separately. A row with a null id is compared but never supplies the component
    id. Other columns pass through unless they share a name with an output column.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    texts = _cluster_texts(docs, n, threshold, cell_nodes, count_links=True)
    rows = passthrough.rows.withColumn("digest", digest(F.col("text"))).join(
        texts, "digest", "left"
    )
    component_id = F.expr("if(size > 0, leader.doc_id, doc_id)")
    return passthrough.restore(
        rows,
        {
            "n_shingles": F.col("size"),
            "component_id": component_id,
            "n_links": F.col("links"),
        },
    )


def drop_near_duplicates(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.75,
    cell_nodes: int = tiles.CELL_NODES,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each connected component of `similar_documents`.

    Identical rows are deduplicated. Rows without words have no links, so all are kept. The columns are unchanged.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    texts = _cluster_texts(docs, n, threshold, cell_nodes, count_links=False)
    leaders = texts.filter("first = leader").select(
        F.struct("digest", "first.doc_id").alias("identity")
    )
    non_blank = passthrough.rows.filter(has_words(F.col("text")))
    non_blank = non_blank.withColumn(
        "identity", F.struct(digest(F.col("text")).alias("digest"), "doc_id")
    )
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy("identity"))
    deduplicated = (
        non_blank.join(leaders, "identity", "left_semi")
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return passthrough.restore(deduplicated).union(
        passthrough.restore(passthrough.rows.filter(~has_words(F.col("text"))))
    )


def _cluster_texts(
    docs: DataFrame, n: int, threshold: float, cell_nodes: int, count_links: bool
) -> DataFrame:
    """Return one row per distinct text: its `digest`, set `size`, `links`, `first` document and component `leader`."""
    if not 0 < threshold <= 1 or n < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and n at least 1."
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    join = _PrefixJoin(n, *exact_threshold.as_integer_ratio())
    # Texts linked to the same anchor are connected. Within half that Jaccard distance, all pairs link (triangle inequality).
    anchor_threshold = (1 + exact_threshold) / 2 if count_links else exact_threshold
    distinct_texts = docs.groupBy(F.coalesce("text", F.lit("")).alias("text")).agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    first_doc = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        digest(F.col("text")).alias("digest"),
    )

    with CheckpointStore(docs.sparkSession, "jaccard-join") as checkpoints:
        texts = checkpoints.store(
            assign_blocks(
                distinct_texts.select("text", "copies", first_doc.alias("first"))
            )
        )
        corpus_bytes = total_bytes(texts)
        store = checkpoints.narrow_store(corpus_bytes)
        frequencies = KeyCounts(
            store,
            texts,
            lambda batch: join.shingle_sets(batch)[0],
            corpus_bytes // BYTES_PER_WORD,
        )
        sets = store(frequencies.apply(join.order_rare_first, _SHINGLE_SET_SCHEMA))

        candidates = sets.filter("size(prefix) > 0").join(
            texts.select("node", "weight", "copies"), "node"
        )
        linked_nodes = store(
            _links(store, store(candidates), join, anchor_threshold, cell_nodes)
        )

        edges = linked_nodes.filter("node != root").selectExpr("node AS a", "root AS b")
        text_stats = (
            texts.join(sets.select("node", "size"), "node")
            .join(
                linked_nodes.groupBy("node").agg(F.sum("links").alias("links")),
                "node",
                "left",
            )
            .join(
                tiles.find_component_leaders(store, edges, texts).drop("first"),
                "node",
                "left",
            )
        )
        links_expr = "if(size > 0, copies - 1 + coalesce(links, 0), 0) AS links"
        return checkpoints.keep(
            text_stats.selectExpr(
                "first.digest",
                "size",
                links_expr,
                "first",
                "coalesce(leader, first) AS leader",
            )
        )


def _links(
    store: Store,
    candidates: DataFrame,
    join: _PrefixJoin,
    anchor_threshold: Fraction,
    cell_nodes: int,
) -> DataFrame:
    """Return rows with a `node`, a `root` it is connected to, and a partial count of its `links`."""

    def flag_near_anchor(*columns: pa.Array) -> list[list[bool]]:
        def is_near_anchor(
            common: bytes, size: int, anchor_common: bytes, anchor_size: int
        ) -> bool:
            combined = np.sort(np.frombuffer(common + anchor_common, np.uint64))
            overlap = int(np.count_nonzero(combined[1:] == combined[:-1]))
            return overlap >= anchor_threshold * (size + anchor_size - overlap)

        return [list(map(is_near_anchor, *(column.to_pylist() for column in columns)))]

    postings = tiles.find_shared_postings(store, join.postings(candidates))
    sets = candidates.drop("prefix")
    anchor_sets = sets.selectExpr(
        "node AS family", "common AS anchor_common", "size AS anchor_size"
    )
    anchor_pairs = (
        tiles.assign_anchors(postings)
        .join(sets.drop("frequencies"), "node")
        .join(anchor_sets, "family")
    )
    anchor_groups = with_batch_columns(
        anchor_pairs,
        "common",
        "settled boolean",
        flag_near_anchor,
        "size",
        "anchor_common",
        "anchor_size",
    )
    anchor_groups = store(
        anchor_groups.select("node", "weight", "copies", "family", "settled")
    )

    anchor_matches = anchor_groups.filter("settled")
    group_sizes = store(
        anchor_matches.groupBy("family").agg(F.sum("copies").alias("documents"))
    )
    group_links = anchor_matches.join(group_sizes, "family").selectExpr(
        "node", "family AS root", "documents - copies AS links"
    )
    tile_members = tiles.assign_tiles(store, postings, anchor_groups, cell_nodes).join(
        sets, "node"
    )
    return group_links.union(
        tiles.compare_in_tiles(tile_members, join.link_tile, ("node", "root", "links"))
    )


@dataclass(frozen=True)
class _PrefixJoin:
    """Per-block and per-tile join steps. The threshold is the integer ratio `above / below`, to keep bounds exact."""

    n: int
    above: int
    below: int

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        return size - -(-size * self.above // self.below) + 1

    def needed_overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        return -(-(size + other_size) * self.above // (self.above + self.below))

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted hashes of each text's distinct n-grams, and the per-text offsets."""
        words = Words(texts, fold_case=True)
        hashes = words.hashes()
        shingles = window_hashes(hashes, self.n)
        sets = [hashes[:0]] * len(texts)
        for i, (start, count) in enumerate(
            zip(words.offsets.tolist(), words.counts.tolist())
        ):
            if count >= self.n:
                text_shingles = np.sort(shingles[start : start + count - self.n + 1])
                sets[i] = text_shingles[
                    np.append(True, text_shingles[1:] != text_shingles[:-1])
                ]
            elif count:
                sets[i] = hash64(
                    window_hashes(hashes[start : start + count], count)
                    + np.uint64(count)
                )
        return np.concatenate(sets), sizes_to_offsets(
            [len(text_shingles) for text_shingles in sets]
        )

    def order_rare_first(
        self, block: pa.RecordBatch, duplicate_counts: DuplicateCounts
    ) -> pa.Table:
        """Sort each shingle set by corpus frequency. N-grams unique to a text sort first and are counted, not stored."""
        shingles, offsets = self.shingle_sets(block["text"])
        frequencies = duplicate_counts.of(shingles)
        sizes = np.diff(offsets)
        prefix_sizes = np.where(
            sizes > 0,
            self.prefix_length(sizes) - row_sums(frequencies == 1, offsets),
            0,
        ).clip(0)
        common = [None] * len(sizes)
        counts = [None] * len(sizes)
        prefixes = [shingles[:0]]
        for i in np.flatnonzero(prefix_sizes):
            shared_indices = offsets[i] + np.flatnonzero(
                frequencies[offsets[i] : offsets[i + 1]] > 1
            )
            shared_indices = shared_indices[
                np.argsort(frequencies[shared_indices], kind="stable")
            ]
            common[i], counts[i] = (
                shingles[shared_indices].tobytes(),
                frequencies[shared_indices].tobytes(),
            )
            prefixes.append(shingles[shared_indices[: prefix_sizes[i]]])
        return pa.table(
            {
                "node": block["node"],
                "size": sizes,
                "prefix": list_array(
                    sizes_to_offsets(prefix_sizes),
                    np.concatenate(prefixes).view(np.int64),
                ),
                "common": pa.array(common, pa.binary()),
                "frequencies": pa.array(counts, pa.binary()),
            }
        )

    def postings(self, sets: DataFrame) -> DataFrame:
        """Return one row per prefix n-gram, with the maximum size of a similar set that first overlaps at that n-gram."""
        shared_count = (F.length("frequencies") / 4).cast("long").alias("shared")
        entries = sets.select("node", "size", shared_count, "prefix").select(
            "*", F.posexplode("prefix").alias("at", "key")
        )
        max_size_expr = f"(shared - at) * {self.above + self.below} div {self.above} - size AS reach"
        return entries.selectExpr("key", "node", "size", max_size_expr)

    def link_tile(
        self, nodes: list[dict], split_index: int | None
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (node, tile-local component root, link count) for each linked node in a tile."""
        tile = _Tile(self, nodes)
        doc_counts = np.array([node["copies"] for node in nodes])
        link_counts = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        for probe in range(split_index or 1, len(nodes)):
            matches = tile.similar_to(probe, before=split_index or probe)
            link_counts[probe] += doc_counts[matches].sum()
            link_counts[matches] += doc_counts[probe]
            merge_mask = np.zeros(len(nodes), bool)
            merge_mask[roots[matches]] = True
            roots[merge_mask[roots]] = roots[probe]
        return (
            (nodes[i]["node"], nodes[roots[i]]["node"], link_counts[i])
            for i in np.flatnonzero(link_counts)
        )


class _Tile:
    """One tile's shingle sets, encoded as ranks in corpus frequency order, with an inverted index of their prefixes."""

    def __init__(self, join: _PrefixJoin, nodes: list[dict]):
        self.join = join
        self.sizes = np.array([node["size"] for node in nodes])
        shared_counts = np.array([len(node["common"]) // 8 for node in nodes])
        self.offsets = sizes_to_offsets(shared_counts)
        self.owners = sizes_to_row_indices(shared_counts)
        self.in_prefix = join.prefix_length(self.sizes) - (self.sizes - shared_counts)

        shingles = np.frombuffer(b"".join(node["common"] for node in nodes), np.uint64)
        frequencies = np.frombuffer(
            b"".join(node["frequencies"] for node in nodes), np.uint32
        )
        _, first_indices, inverse = np.unique(
            shingles, return_index=True, return_inverse=True
        )
        self.ranks = np.argsort(np.argsort(frequencies[first_indices], kind="stable"))[
            inverse
        ]
        self.marks = np.zeros(len(first_indices), bool)
        self.by_owner = self.owners * len(self.marks) + self.ranks

        entries = concat_ranges(self.offsets[:-1], self.in_prefix)
        self.entries = entries[np.argsort(self.ranks[entries], kind="stable")]
        self.by_rank = self.ranks[self.entries] * len(nodes) + self.owners[self.entries]

    def similar_to(self, probe: int, before: int) -> np.ndarray:
        """Return the indices of the sets similar to set `probe`, searching only the first `before` sets."""
        probe_size = self.sizes[probe]
        probe_ranks = self.ranks[self.offsets[probe] : self.offsets[probe + 1]]
        lookup_keys = probe_ranks[: self.in_prefix[probe]] * len(self.sizes)
        starts = np.searchsorted(self.by_rank, lookup_keys)
        matches = self.entries[
            concat_ranges(
                starts, np.searchsorted(self.by_rank, lookup_keys + before) - starts
            )
        ]
        prefix_overlap = np.bincount(self.owners[matches], minlength=before)
        last_match = np.zeros(before, np.int64)
        np.maximum.at(last_match, self.owners[matches], matches)

        candidates = np.flatnonzero(prefix_overlap)
        sizes, last_match = self.sizes[candidates], last_match[candidates]
        needed = (
            self.join.needed_overlap(probe_size, sizes) - prefix_overlap[candidates]
        )
        probe_starts = np.searchsorted(probe_ranks, self.ranks[last_match]) + 1
        passes_length = (
            np.minimum(probe_size, sizes) * self.join.below
            >= np.maximum(probe_size, sizes) * self.join.above
        )
        passes_position = (
            np.minimum(
                len(probe_ranks) - probe_starts,
                self.offsets[candidates + 1] - last_match - 1,
            )
            >= needed
        )
        passes_both = passes_length & passes_position
        candidates, needed, probe_starts, last_match = (
            column[passes_both]
            for column in (candidates, needed, probe_starts, last_match)
        )

        passes_suffix = (
            self._suffix_bound(probe_ranks, probe_starts, candidates, last_match + 1)
            >= needed
        )
        candidates, needed, last_match = (
            column[passes_suffix] for column in (candidates, needed, last_match)
        )
        return candidates[
            self._overlap(probe_ranks, last_match + 1, self.offsets[candidates + 1])
            >= needed
        ]

    def _suffix_bound(
        self,
        probe_ranks: np.ndarray,
        probe_starts: np.ndarray,
        candidates: np.ndarray,
        candidate_starts: np.ndarray,
    ) -> np.ndarray:
        """Upper-bound the suffix overlap: split both sets at the same pivots and sum the smaller size of each part."""
        probe_splits = np.arange(_SUFFIX_PARTS + 1) * len(probe_ranks) // _SUFFIX_PARTS
        pivots = np.concatenate(
            ([0], probe_ranks[probe_splits[1:-1]], [len(self.marks)])
        )
        candidate_splits = np.searchsorted(
            self.by_owner, candidates[:, None] * len(self.marks) + pivots
        )
        probe_part_sizes = np.diff(np.maximum(probe_splits, probe_starts[:, None]))
        return np.minimum(
            probe_part_sizes,
            np.diff(np.maximum(candidate_splits, candidate_starts[:, None])),
        ).sum(axis=1)

    def _overlap(
        self, probe_ranks: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        self.marks[probe_ranks] = True
        overlap = row_sums(
            self.marks[self.ranks[concat_ranges(starts, ends - starts)]],
            sizes_to_offsets(ends - starts),
        )
        self.marks[probe_ranks] = False
        return overlap
