"""Array-backed SentencePiece vocabulary and the segmentation lattice for a batch of texts."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from earlytally.llm.arrays import (
    list_array,
    hash64,
    sizes_to_offsets,
    sizes_to_row_indices,
    concat_ranges,
    text_bytes,
)

_SPACE_MARK = "▁"
END = 0


@dataclass(frozen=True)
class Vocabulary:
    """Surface bytes and log probabilities by piece id, byte fallback ids, and a double-array trie of the pieces.

    Byte `b` transitions from trie node `n` to `base[n] + b` if that node's `parent` is `n`. `piece` holds the id of
    the piece that ends at each node.
    """

    surfaces: pa.Array
    log_probs: np.ndarray
    byte_ids: np.ndarray
    base: np.ndarray
    parent: np.ndarray
    piece: np.ndarray

    @classmethod
    def load(cls, model_path: str) -> Vocabulary:
        """Load a lossless model: one with byte fallback, no normalization and no pieces that span words.

        Unigram scores are already log probabilities. BPE scores are only ranks, so they are converted with Zipf's law.
        """
        model = SentencePieceProcessor(model_file=model_path)
        surfaces, byte_ids, pieces = [], {}, {}
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:-1]))
                byte_ids[surfaces[-1][0]] = piece_id
            elif (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                surfaces.append(b"")
            else:
                surfaces.append(piece.replace(_SPACE_MARK, " ").encode())
                pieces[surfaces[-1]] = piece_id
        probe = " ﬁ  Ａ\t"
        is_lossless = (
            len(byte_ids) == 256 and model.decode(model.encode(probe)) == probe
        )
        if not is_lossless or any(b" " in surface.lstrip(b" ") for surface in pieces):
            raise ValueError(
                f"{model_path} must have byte fallback, no normalization and no piece that spans words."
            )

        ids = list(pieces.values())
        log_probs = np.array(
            [model.get_score(piece_id) for piece_id in range(len(model))]
        )
        if (log_probs == np.rint(log_probs)).all():
            zipf = 1 / np.arange(1, len(ids) + 1)
            log_probs[ids] = np.log(zipf / zipf.sum())
        fallback_ids = np.array([byte_ids[byte] for byte in range(256)], np.int32)
        log_probs[fallback_ids] = log_probs[ids].min()
        return cls(
            pa.array(surfaces, pa.binary()),
            log_probs,
            fallback_ids,
            *_build_double_array_trie(pieces),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to UTF-8 bytes, skipping control, null and out-of-vocabulary ids."""
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(
                pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.surfaces))
            ),
            flat_ids,
            None,
        )
        pieces = list_array(
            sizes_to_offsets(ids.value_lengths().fill_null(0)),
            self.surfaces.take(valid_ids).fill_null(b""),
        )
        joined = pc.binary_join(pieces, b"")
        return pc.if_else(
            pc.starts_with(joined, " "), pc.binary_slice(joined, 1, 2**31 - 1), joined
        )


class Lattice:
    """All segmentations of a batch of texts, each weighted by its pieces' joint probability to the power `alpha`.

    No piece spans words, so a text's lattice is a chain of word lattices, and each distinct word is built once.
    The outgoing arcs of node `n` are `first_arc[n]:first_arc[n + 1]`, and `END` is the terminal node of every word.
    An arc's `log_prob` is conditional on its `source` and already accounts for all paths that continue from the arc.
    """

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array, alpha: float):
        words, self.first_word = _split_words(texts)
        encoded_words = words.dictionary_encode()
        data, offsets = text_bytes(encoded_words.dictionary)

        # Number nodes by their distance from the end of the word, so that each distance is a contiguous slice.
        distance = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        positions = np.argsort(
            distance.astype(np.min_scalar_type(distance.max(initial=0))), kind="stable"
        )
        position_to_node = np.full(len(data) + 1, END)
        position_to_node[positions] = np.arange(1, len(data) + 1)
        self._word_nodes = position_to_node[offsets[encoded_words.indices.to_numpy()]]
        position_to_node[offsets] = END

        matches, out_degrees = _match_pieces(
            vocabulary, data, positions, distance[positions]
        )
        self.first_arc = np.append(0, sizes_to_offsets(out_degrees))
        self.source = sizes_to_row_indices(out_degrees) + 1
        self.target, self.piece = np.empty(len(self.source), np.int64), np.empty(
            len(self.source), np.int32
        )
        for length, nodes, ranks, pieces in matches:
            arcs = self.first_arc[nodes + 2] - 1 - ranks
            self.target[arcs], self.piece[arcs] = (
                position_to_node[positions[nodes] + length],
                pieces,
            )

        self.log_prob = alpha * vocabulary.log_probs[self.piece]
        backward_scores = np.zeros(len(data) + 1)
        level_offsets = sizes_to_offsets(np.bincount(distance)[1:]) + 1
        for start, end in zip(level_offsets, level_offsets[1:]):
            arcs = slice(self.first_arc[start], self.first_arc[end])
            sources = self.source[arcs] - start
            scores = self.log_prob[arcs] + backward_scores[self.target[arcs]]
            max_scores = np.maximum.reduceat(
                scores, self.first_arc[start:end] - arcs.start
            )
            backward_scores[start:end] = max_scores + np.log(
                np.bincount(sources, np.exp(scores - max_scores[sources]))
            )
            self.log_prob[arcs] = scores - backward_scores[start:end][sources]
        self._chance = np.exp(self.log_prob)
        with np.errstate(divide="ignore"):
            self.log_prob_of_others = np.log1p(-self._chance)

    def sample(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample one path per word and return flat arcs and word offsets. A path depends only on its text's seed."""
        word_counts = np.diff(self.first_word)
        word_seeds = hash64(
            np.repeat(seeds, word_counts)
            + concat_ranges(0, word_counts).view(np.uint64)
        )
        words = np.arange(len(word_seeds))
        nodes = self._word_nodes
        steps = []
        path_lengths = np.zeros(len(words), np.int64)
        while len(words):
            arcs = self.first_arc[nodes]
            residual = (hash64(word_seeds[words] + np.uint64(len(steps))) >> 11).view(
                np.int64
            ) / 2**53 - self._chance[arcs]
            pending = np.flatnonzero(residual > 0)
            while len(pending):
                pending = pending[
                    arcs[pending] + 1 < self.first_arc[nodes[pending] + 1]
                ]
                arcs[pending] += 1
                residual[pending] -= self._chance[arcs[pending]]
                pending = pending[residual[pending] > 0]
            steps.append((words, arcs))
            path_lengths[words] = len(steps)
            nodes = self.target[arcs]
            unfinished = np.flatnonzero(nodes != END)
            words = words[unfinished]
            nodes = nodes[unfinished]

        offsets = sizes_to_offsets(path_lengths)
        path = np.empty(offsets[-1], np.int64)
        for step, (words, arcs) in enumerate(steps):
            path[offsets[words] + step] = arcs
        return path, offsets


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words, with leading spaces, and each text's first word index. Non-empty texts get a space prefix."""
    data, offsets = text_bytes(texts)
    non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][non_empty], ord(" "))
    offsets = offsets + sizes_to_offsets(non_empty)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )
    return words, np.searchsorted(bounds, offsets)


def _match_pieces(
    vocabulary: Vocabulary,
    data: np.ndarray,
    positions: np.ndarray,
    distance: np.ndarray,
) -> tuple[list[tuple], np.ndarray]:
    """Traverse the trie from all positions at once. Return `(length, nodes, ranks, pieces)` groups and out-degrees."""
    out_degrees = np.zeros(len(positions), np.int64)
    matches = []
    nodes = np.arange(len(positions))
    state = np.zeros(len(positions), np.int64)
    for length in count(1):
        first_in_bounds = np.searchsorted(nodes, np.searchsorted(distance, length))
        nodes = nodes[first_in_bounds:]
        state = state[first_in_bounds:]
        if not len(nodes):
            break
        child = vocabulary.base[state] + data[positions[nodes] + (length - 1)]
        valid_indices = np.flatnonzero(vocabulary.parent[child] == state)
        nodes = nodes[valid_indices]
        state = child[valid_indices]
        pieces = vocabulary.piece[state]
        terminal_indices = np.flatnonzero(pieces >= 0)
        matched = nodes[terminal_indices]
        ranks = out_degrees[matched]
        matches.append((length, matched, ranks, pieces[terminal_indices]))
        out_degrees[matched] = ranks + 1

    unmatched = np.flatnonzero(out_degrees == 0)
    out_degrees[unmatched] = 1
    return [
        *matches,
        (1, unmatched, 0, vocabulary.byte_ids[data[positions[unmatched]]]),
    ], out_degrees


def _build_double_array_trie(
    pieces: dict[bytes, int],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    transitions = defaultdict(set)
    for surface in pieces:
        for length, byte in enumerate(surface):
            transitions[surface[:length]].add(byte)

    size = (
        sum(
            max(next_bytes) - min(next_bytes) + 1 for next_bytes in transitions.values()
        )
        + 512
    )
    base = np.zeros(size, np.int64)
    parent = np.full(size, -1, np.int32)
    piece = np.full(size, -1, np.int32)
    prefix_to_node, next_free_slot = {b"": 0}, 256
    for prefix, next_bytes in transitions.items():
        node = prefix_to_node[prefix]
        base[node] = start = next_free_slot - min(next_bytes)
        next_free_slot = start + max(next_bytes) + 1
        for byte in next_bytes:
            child_prefix = prefix + bytes([byte])
            prefix_to_node[child_prefix] = child = start + byte
            parent[child], piece[child] = node, pieces.get(child_prefix, -1)
    return base, parent, piece
