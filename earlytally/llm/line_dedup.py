"""Remove exact and near-duplicate lines across a corpus using MinHash LSH over character shingles.

Candidate pairs that share an LSH band are verified by exact Jaccard similarity. Distributed union-find groups the
verified edges into connected components, and the first line of each component is kept.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlytally.llm import tiles
from earlytally.llm.arrays import (
    sliding_uint64,
    hash64,
    pack_rows,
    run_starts,
    text_bytes,
    unpack_rows,
)
from earlytally.llm.batches import with_batch_columns, text_slices
from earlytally.llm.columns import PassthroughColumns
from earlytally.llm.key_counts import shard_count, to_probes
from earlytally.llm.steps import CheckpointStore
from earlytally.llm.words import has_words
from earlytally.operators.components import connected_components
from earlytally.workspace import Store

_EMPTY_BIN = np.uint32(2**32 - 1)
_MULTIPLIERS, _POSITION_WEIGHTS = np.split(
    hash64(hash64(np.arange(1, 11))) | np.uint64(1), [2]
)
_MESSAGE_SCHEMA = "shard bigint, known boolean, probes binary, lines binary"
# Families with fewer lines than this get no dedicated cells and are pooled by connected component.
_MIN_FAMILY_SIZE = 64
# Estimated bytes per character during verification: one shingle hash plus the character itself.
_SET_BYTES = 10


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and MinHash LSH parameters for detecting near-duplicate lines.

    Two lines match if their sets of `shingle`-character n-grams have a Jaccard similarity of at least `threshold`.
    A line shorter than one shingle matches only its exact duplicates. With the default `bands` of `rows` hashes each,
    a pair exactly at the threshold is detected with probability 0.999, and recall is higher for more similar pairs.
    """

    threshold: float = 0.75
    shingle: int = 8
    bands: int = 26
    rows: int = 5

    def __post_init__(self) -> None:
        if not 1 <= self.shingle <= 8 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle has 1 to 8 characters, and the threshold is above 0 and at most 1."
            )

    def shingles(self, line: str) -> np.ndarray:
        """Return sorted, distinct 64-bit hashes of all code point shingles. `line` must span at least one shingle."""
        code_points = np.frombuffer(line.encode("utf-32-le"), np.uint32)
        hashes = np.correlate(code_points, _POSITION_WEIGHTS[: self.shingle])
        hashes.sort()
        is_first = np.ones(len(hashes), bool)
        np.not_equal(hashes[1:], hashes[:-1], out=is_first[1:])
        return hashes[is_first]

    def alike(self, shingles: np.ndarray, other_shingles: np.ndarray) -> bool:
        if (
            min(len(shingles), len(other_shingles))
            / max(len(shingles), len(other_shingles))
            < self.threshold
        ):
            return False
        combined = np.concatenate((shingles, other_shingles))
        combined.sort()
        intersection_size = np.count_nonzero(combined[1:] == combined[:-1])
        return bool(
            intersection_size / (len(combined) - intersection_size) >= self.threshold
        )

    def band_keys(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of lines at least one shingle long, and a row of 64-bit band keys for each."""
        weights = hash64(np.arange(1, self.bands * self.rows + 1)).reshape(
            self.bands, self.rows
        ) | np.uint64(1)
        indices, keys = [], []
        for chunk in text_slices(lines, 2**17):
            eligible_indices, signatures = self._signatures(lines[chunk])
            indices.append(chunk.start + eligible_indices)
            banded = signatures.reshape(-1, self.bands, self.rows).astype(np.uint64)
            keys.append(hash64(np.einsum("lbr,br->lb", banded, weights)))
        return np.concatenate(indices), np.concatenate(keys)

    def _signatures(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Compute one-permutation MinHash signatures, hashing each shingle once into one bin (Shrivastava, 2017)."""
        data, offsets = text_bytes(lines)
        # Hash only each character's last byte so that a shingle fits in one integer. Verification uses full characters.
        non_final_bytes = np.flatnonzero(data[1:] & 0xC0 == 0x80)
        characters = np.delete(data, non_final_bytes)
        offsets = offsets - np.searchsorted(non_final_bytes, offsets)
        counts = np.maximum(np.diff(offsets) - self.shingle + 1, 0)
        eligible_indices = np.flatnonzero(counts)
        num_bins = self.bands * self.rows

        hashes = sliding_uint64(characters) * (
            _MULTIPLIERS[0] << np.uint64(8 * (8 - self.shingle))
        )
        hashes ^= hashes >> 32
        hashes *= _MULTIPLIERS[1]
        values = hashes.view(np.uint32)[::2] >> 1
        bin_hashes = hashes.view(np.uint16)[3::4]
        # Shingles that cross a line boundary go to an extra row of bins, which is discarded.
        rows = np.column_stack(
            (np.cumsum(counts > 0) - 1, np.full(len(counts), len(eligible_indices)))
        )
        bin_indices = np.repeat(
            num_bins * rows.ravel(),
            np.column_stack((counts, np.diff(offsets) - counts)).ravel(),
        )
        bin_indices += bin_hashes * np.uint32(num_bins) >> 16
        min_hashes = np.full((len(eligible_indices) + 1) * num_bins, _EMPTY_BIN)
        np.minimum.at(min_hashes, bin_indices, values)
        min_hashes = min_hashes[:-num_bins]

        # Densification: fill empty bins from other bins, using the same probe sequence for every line.
        signatures = min_hashes.copy()
        empty_bins = np.flatnonzero(min_hashes == _EMPTY_BIN)
        attempt = 0
        columns = empty_bins % num_bins
        while len(empty_bins):
            attempt += 1
            shift = (
                hash64(np.arange(num_bins) + attempt * num_bins) % np.uint64(num_bins)
            ).view(np.int64) - np.arange(num_bins)
            signatures[empty_bins] = fill_values = min_hashes[
                empty_bins + shift[columns]
            ]
            unfilled = np.flatnonzero(fill_values == _EMPTY_BIN)
            empty_bins = empty_bins[unfilled]
            columns = columns[unfilled]
        return eligible_indices, signatures


def drop_repeated_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    cell_nodes: int = tiles.CELL_NODES,
) -> DataFrame:
    """Deduplicate the lines of `text` across `docs`, adding `n_lines` and `n_lines_removed` columns.

    Text is split on line feeds, and exact duplicates are identified by a 128-bit fingerprint. The first line of each
    connected component is kept, ordered by `doc_id` (nulls last) and then by line number.

    Blank lines are always kept and are not counted, and null text stays null. Rows with the same id and text are
    treated as one document and get the same result; different texts with the same id are ordered by their hash. Other
    columns pass through unless their names collide with an output column.
    """
    document_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("version"),
    )
    lines = docs.select(document_key.alias("document"), "text")
    lines = lines.select(
        "document", F.posexplode(F.split("text", "\n")).alias("number", "text")
    )
    lines = lines.filter(has_words(F.col("text")))
    lines = lines.select(
        "text",
        F.xxhash64("text").alias("line"),
        F.struct("document", "number").alias("first"),
    )

    with CheckpointStore(docs.sparkSession, "line-dedup") as checkpoints:
        line_count, total_bytes = lines.agg(
            F.count("*"), F.sum(F.octet_length("text"))
        ).first()
        store = checkpoints.narrow_store(total_bytes or 0)
        shared_keys = store(
            _find_shared_band_keys(
                lines,
                similarity,
                shard_count(docs.sparkSession, line_count * similarity.bands),
            )
        )
        # Carry text downstream only for lines that share a band key with another line.
        joined = lines.join(shared_keys.select("line", "anchor"), "line", "left")
        fingerprint = F.struct("line", F.xxhash64(F.lit(1), "text")).alias(
            "fingerprint"
        )
        joined = joined.select(
            fingerprint,
            "first",
            F.when(F.isnotnull("anchor"), F.col("text")).alias("text"),
        )
        # The grouping key differs from the join key, so AQE can still split partitions skewed by a frequent line.
        distinct_lines = joined.groupBy("fingerprint").agg(
            F.min("first").alias("first"), F.first("text").alias("text")
        )
        node_id = F.monotonically_increasing_id().alias("node")
        distinct_lines = checkpoints.store(
            distinct_lines.select("fingerprint.line", "first", "text", node_id)
        )

        candidates = distinct_lines.filter("text IS NOT NULL")
        families = store(_assign_families(candidates, shared_keys, similarity))
        edges = families.filter("node != family").selectExpr("node AS a", "family AS b")
        edges = edges.union(
            _find_cross_family_edges(store, families, similarity, cell_nodes)
        )
        duplicates = tiles.find_component_leaders(store, edges, candidates).filter(
            "first != leader"
        )
        deduplicated = distinct_lines.join(duplicates, "node", "left_anti")
        kept_line_numbers = checkpoints.keep(
            deduplicated.groupBy("first.document").agg(
                F.collect_list("first.number").alias("kept")
            )
        )

    passthrough = PassthroughColumns(docs, "doc_id", "text")
    df = passthrough.rows.withColumn("document", document_key).join(
        kept_line_numbers, "document", "left"
    )
    df = df.withColumns(
        {"kept": F.coalesce("kept", F.array()), "lines": F.split("text", "\n")}
    )
    blank_line_numbers = F.array_compact(
        F.transform("lines", lambda line, idx: F.when(~has_words(line), idx))
    )
    output_lines = F.transform(
        F.sort_array(F.concat("kept", "blank")), lambda idx: F.get("lines", idx)
    )
    df = df.withColumn("blank", blank_line_numbers).withColumn(
        "text", F.array_join(output_lines, "\n")
    )
    n_lines = F.coalesce(F.array_size("lines") - F.array_size("blank"), F.lit(0)).cast(
        "long"
    )
    return passthrough.restore(
        df, {"n_lines": n_lines, "n_lines_removed": n_lines - F.array_size("kept")}
    )


def _find_shared_band_keys(
    lines: DataFrame, similarity: LineSimilarity, num_shards: int
) -> DataFrame:
    """Return each `line` hash that shares band keys with another, with those `keys` and an `anchor` hash <= its own.

    Keys are shuffled in packed rows to shards of the key space. Each batch emits a key once, with its minimum line
    hash. Lines that share a key within a batch are flagged as `known` and sent to an arbitrary shard, so a hot key
    cannot cause skew.
    """

    def emit_band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, first_indices = np.unique(
                batch["line"].to_numpy(), return_index=True
            )
            eligible_indices, keys = similarity.band_keys(
                batch["text"].take(first_indices)
            )
            line_hashes = hashes[eligible_indices].repeat(similarity.bands)
            probes, min_line_hashes, shared_postings = _group_by_key(
                to_probes(keys.ravel(), num_shards), line_hashes
            )
            bounds = np.append(np.flatnonzero(run_starts(probes >> 32)), len(probes))
            shard_ids = (probes[bounds[:-1]] >> 32).view(np.int64)
            yield _build_message_batch(
                shard_ids,
                False,
                pack_rows(probes.astype(np.uint32), bounds),
                pack_rows(min_line_hashes, bounds),
            )
            shared_bounds = np.array([0, shared_postings.shape[1]])
            yield _build_message_batch(
                hashes[:1] % num_shards,
                True,
                pack_rows(shared_postings[0], shared_bounds),
                pack_rows(shared_postings[1:].T.ravel(), 2 * shared_bounds),
            )

    def merge_postings(shard_key: tuple[pa.Scalar], messages: pa.Table) -> pa.Table:
        known_shared = messages.filter(messages["known"])
        unresolved = messages.filter(~messages["known"].to_numpy())
        probes = unpack_rows(unresolved["probes"], np.uint32) | np.uint64(
            shard_key[0].as_py() << 32
        )
        cross_batch = _group_by_key(probes, unpack_rows(unresolved["lines"], np.int64))[
            2
        ]
        within_batch = (
            unpack_rows(known_shared["probes"], np.int64),
            *unpack_rows(known_shared["lines"], np.int64).reshape(-1, 2).T,
        )
        postings = pa.table(
            list(np.hstack((cross_batch, within_batch))), ["key", "line", "lowest"]
        )
        return postings.group_by(postings.column_names, use_threads=False).aggregate([])

    # Sorting puts identical lines in the same batch and keeps batches and output deterministic across task retries.
    messages = (
        lines.select("line", "text")
        .sortWithinPartitions("line")
        .mapInArrow(emit_band_keys, _MESSAGE_SCHEMA)
    )
    postings = messages.groupBy("shard").applyInArrow(
        merge_postings, "key bigint, line bigint, lowest bigint"
    )
    # A line's keys come from different shards, so partial aggregation before the shuffle would save nothing.
    by_line = postings.repartition("line").groupBy("line")
    return by_line.agg(
        F.collect_set("key").alias("keys"), F.min("lowest").alias("anchor")
    )


def _build_message_batch(
    shard_ids: np.ndarray, known_shared: bool, probes: pa.Array, lines: pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": shard_ids,
            "known": pa.repeat(known_shared, len(shard_ids)),
            "probes": probes,
            "lines": lines,
        }
    )


def _group_by_key(
    keys: np.ndarray, line_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, the minimum line hash per key, and postings for keys shared by different lines.

    The postings array has three rows: key, line hash and minimum line hash.
    """
    order = np.argsort(keys)
    keys, line_hashes = keys[order], line_hashes[order]
    is_group_start = run_starts(keys)
    repeated = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
    group_starts = np.flatnonzero(is_group_start[repeated])
    group_ids = np.cumsum(is_group_start[repeated]) - 1
    group_min, group_max = (
        ufunc.reduceat(line_hashes[repeated], group_starts)[group_ids]
        for ufunc in (np.minimum, np.maximum)
    )
    shared_postings = np.stack(
        (keys[repeated].view(np.int64), line_hashes[repeated], group_min)
    )[:, group_min < group_max]
    line_hashes[repeated] = group_min
    return keys[is_group_start], line_hashes[is_group_start], shared_postings


def _assign_families(
    candidates: DataFrame, shared_keys: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Set each candidate's `family` to its anchor's node id if the two match, or to its own node id otherwise.

    This single comparison per candidate resolves most near-duplicates, regardless of how many a line has.
    """

    def matches_anchor(texts: pa.Array, anchor_texts: pa.Array) -> list[list[bool]]:
        get_shingles = cache(similarity.shingles)
        pairs = zip(texts.to_pylist(), anchor_texts.to_pylist())
        return [
            [
                line == anchor
                or similarity.alike(similarity.shingles(line), get_shingles(anchor))
                for line, anchor in pairs
            ]
        ]

    # An anchor may be the minimum only within one batch; follow it to its own anchor to get the global minimum.
    anchor_parents = shared_keys.selectExpr("line AS anchor", "anchor AS line")
    anchors = candidates.selectExpr(
        "line", "node AS anchor_node", "text AS anchor_text"
    )
    anchors = anchor_parents.join(anchors, "line").drop("line")
    anchor_pairs = (
        candidates.select("line", "node", "text")
        .join(shared_keys, "line")
        .join(anchors, "anchor")
    )
    compared = with_batch_columns(
        anchor_pairs, "text", "alike boolean", matches_anchor, "anchor_text"
    )
    return compared.selectExpr(
        "node", "if(alike, anchor_node, node) AS family", "keys", "text"
    )


def _find_cross_family_edges(
    store: Store, lines: DataFrame, similarity: LineSimilarity, cell_nodes: int
) -> DataFrame:
    """Return verified edges `(a, b)` connecting all matching `lines` from different families that share a band key."""
    postings = lines.select(
        "node",
        "family",
        (_SET_BYTES * F.length("text").cast("long")).alias("weight"),
        "keys",
    )
    postings = tiles.find_shared_postings(
        store, postings.withColumn("key", F.explode("keys")).drop("keys"), "family"
    )
    components = connected_components(
        postings.selectExpr("family AS a", "lowest AS b").distinct(), store=store
    )
    nodes = postings.select("node", "family", "weight").distinct()
    size_flags = nodes.groupBy("family").agg(
        (F.count("*") >= min(_MIN_FAMILY_SIZE, cell_nodes)).alias("settled")
    )
    family_components = store(
        size_flags.join(components.withColumnRenamed("node", "family"), "family")
    )
    group_expr = "if(settled, family, component) AS family"
    assigned_nodes = store(
        nodes.join(family_components, "family").selectExpr(
            "node", "weight", group_expr, "settled"
        )
    )

    members = tiles.assign_tiles(
        store,
        postings.selectExpr("key", "node", "0 AS size", "0 AS reach"),
        assigned_nodes,
        cell_nodes,
    )
    return tiles.compare_in_tiles(
        members.join(lines, "node"),
        lambda *tile: _find_tile_edges(similarity, *tile),
        ("a", "b"),
    )


def _find_tile_edges(
    similarity: LineSimilarity, lines: list[dict], split_index: int | None
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of a tile's matching lines that share a band key, skipping already connected pairs."""
    families = defaultdict(set)
    inverted_index = defaultdict(set)
    for idx, line in enumerate(lines):
        families[line["family"]].add(idx)
    components = [families[line["family"]] for line in lines]
    get_shingles = cache(lambda idx: similarity.shingles(lines[idx]["text"]))

    for idx, line in enumerate(lines):
        lookup_keys = line["keys"] if split_index is None or idx >= split_index else ()
        candidates = (
            set().union(*(inverted_index[key] for key in lookup_keys)) - components[idx]
        )
        while candidates:
            other_idx = candidates.pop()
            if similarity.alike(get_shingles(idx), get_shingles(other_idx)):
                yield line["node"], lines[other_idx]["node"]
                smaller, larger = sorted(
                    (components[idx], components[other_idx]), key=len
                )
                larger |= smaller
                candidates -= larger
                for member in smaller:
                    components[member] = larger
        if split_index is None or idx < split_index:
            for key in line["keys"]:
                inverted_index[key].add(idx)
