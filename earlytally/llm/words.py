"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from earlytally.llm.arrays import (
    sliding_uint64,
    list_array,
    hash64,
    sizes_to_offsets,
    concat_ranges,
    text_bytes,
)

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_SPACE = ord(" ")
_LOW_BYTES = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)


def has_words(text: Column) -> Column:
    """Return a predicate that is false if `text` is null, empty or only ASCII whitespace."""
    return text.isNotNull() & (F.ltrim(text, F.lit(WHITE_SPACE.decode())) != "")


class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch. Null texts have no words.

    Texts are split on any of the ASCII `separators`, and `fold_case` lowercases only A to Z. Text `i` contains the
    words from `offsets[i]` up to, but not including, `offsets[i + 1]`.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = False
    ):
        raw, byte_offsets = text_bytes(texts)
        upper, lower = (
            (ascii_uppercase.encode(), ascii_lowercase.encode())
            if fold_case
            else (b"", b"")
        )
        table = bytes.maketrans(separators + upper, b" " * len(separators) + lower)
        self._data = np.frombuffer(
            np.insert(raw, byte_offsets, _SPACE).tobytes().translate(table), np.uint8
        )
        in_word = self._data != _SPACE
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._text_starts = byte_offsets + np.arange(1, len(byte_offsets) + 1)
        self.offsets = np.searchsorted(self._edges[::2], self._text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self._edges) // 2

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_idx, side="right") - 1

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word. Different seeds give independent hashes."""
        starts = self._edges[::2]
        sizes = self._edges[1::2] - starts
        chunks = sliding_uint64(self._data)
        salt = seed << 40
        hashes = hash64(
            (chunks[starts] & _LOW_BYTES[np.minimum(sizes, 8)]) ^ hash64(salt + sizes)
        )
        long_words = np.flatnonzero(sizes > 8)
        n_tail_chunks = (sizes[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_chunks)
        byte_offsets = 8 * concat_ranges(1, n_tail_chunks)
        tail = (
            chunks[starts[word_idx] + byte_offsets]
            & _LOW_BYTES[np.minimum(sizes[word_idx] - byte_offsets, 8)]
        )
        np.add.at(hashes, word_idx, hash64(tail ^ hash64(salt - byte_offsets)))
        return hashes

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of `size` words that does not cross a text boundary."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - size + 1, 0))

    def joined(self, word_idx: np.ndarray, group_sizes: np.ndarray) -> pa.Array:
        """Join the given words with single spaces, in groups of `group_sizes`, and return a binary array."""
        boundaries = np.concatenate(([0], self._edges))
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self._data)]
        gaps_and_words = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        groups = list_array(
            sizes_to_offsets(group_sizes), gaps_and_words.take(2 * word_idx + 1)
        )
        return pc.binary_join(groups, pa.scalar(b" ", pa.large_binary()))

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """For each text, return the `start` and `end` code point offsets of each run of words selected by `mask`."""
        continues_run = np.zeros(len(self) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        first = np.flatnonzero(mask & ~continues_run[:-1])
        last = np.flatnonzero(mask & ~continues_run[1:])
        continuation_bytes = np.flatnonzero(self._data & 0xC0 == 0x80)
        text_start, start, end = (
            offset - np.searchsorted(continuation_bytes, offset)
            for offset in (
                self._text_starts[self.text_of(first)],
                self._edges[2 * first],
                self._edges[2 * last + 1],
            )
        )
        spans = pa.StructArray.from_arrays(
            [start - text_start, end - text_start], ["start", "end"]
        )
        return list_array(np.searchsorted(first, self.offsets), spans)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every full sliding window of `size` words.

    Each hash combines two subwindows that are at least half as long and cover it, so the cost is logarithmic in `size`.
    """
    span = 1
    while span < size:
        step = min(span, size - span)
        hashes = (
            hash64(hashes[: max(len(hashes) - step, 0)] + np.uint64(span))
            + hashes[step:]
        )
        span += step
    return hashes


def remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    """Remove each text's spans, preserving all other characters. Spans must be sorted and non-overlapping."""

    def remove_from_text(text: str, text_spans: list[dict]) -> str:
        bounds = [
            0,
            *(span[field] for span in text_spans for field in ("start", "end")),
            len(text),
        ]
        return "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))

    has_spans = pc.greater(spans.value_lengths(), 0)
    cleaned_texts = map(
        remove_from_text,
        texts.filter(has_spans).to_pylist(),
        spans.filter(has_spans).to_pylist(),
    )
    return pc.replace_with_mask(texts, has_spans, pa.array(cleaned_texts, texts.type))
