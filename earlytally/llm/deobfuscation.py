"""Restore words obfuscated by leetspeak, masking, spacing or repeated characters.

Obfuscation is modelled as a noisy channel. Each character of a candidate word can be kept, replaced by a letter that it
resembles or masks, or deleted, each at a cost. Viterbi decoding finds the path through this lattice that minimises
channel cost plus negative log-likelihood under a character language model of the corpus.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlytally.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    slices_by_weight,
)
from earlytally.llm.batches import text_slices

# Maps digits, symbols, and Cyrillic and Greek letters to the Latin letters they commonly replace.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "€": "e",
    "!": "il",
    "|": "li",
    "+": "t",
    "а": "a",
    "в": "b",
    "е": "e",
    "к": "k",
    "м": "m",
    "н": "h",
    "о": "o",
    "р": "p",
    "с": "c",
    "т": "t",
    "у": "y",
    "х": "x",
    "ѕ": "s",
    "і": "il",
    "ј": "j",
    "α": "a",
    "β": "b",
    "ε": "e",
    "ι": "i",
    "κ": "k",
    "ν": "vn",
    "ο": "o",
    "ρ": "p",
    "τ": "t",
    "υ": "uy",
    "χ": "x",
}
# Homoglyphs treated as ordinary punctuation unless followed by a word character.
_PUNCTUATION = "!|+"
# Separators inserted to break up a word, including the soft hyphen and zero-width characters.
_JOINERS = ".-_*~\u00ad\u200b\u200c\u200d"
# The joiner that can also mask any single letter.
_MASK = "*"

# The model uses 5-grams over 32 symbols: the word boundary, a to z, and five buckets for all other letters.
_ORDER, _BITS, _SYMBOLS = 5, 5, 32
_CONTEXT_BITS = _BITS * (_ORDER - 1)
_A_TO_Z = np.arange(1, 27, dtype=np.uint8)
# Costs are integers, in units of 1/8 nat.
_COST_UNITS_PER_NAT = 8
_AS_LETTER = 1 * _COST_UNITS_PER_NAT
_AS_HIDDEN_LETTER = 2 * _COST_UNITS_PER_NAT
_SIGN_IN_WORD = 4 * _COST_UNITS_PER_NAT
_SIGN_AFTER_WORD = _COST_UNITS_PER_NAT // 2
_DROP_DOUBLE = 4 * _COST_UNITS_PER_NAT
_DROP_STRETCHED = _COST_UNITS_PER_NAT // 4
_DROP_JOINER = 3 * _COST_UNITS_PER_NAT
_DROP_SPACING = _COST_UNITS_PER_NAT // 4
_KEEP_SPACING = 2 * _COST_UNITS_PER_NAT
_UNLIKELY_END = 7 * _COST_UNITS_PER_NAT
_NO_ARC, _DROP_ARC, _PAD = -1, 3, 2
_LONGEST_LATTICE = 256
_POSITIONS_AT_ONCE = 2**16
_WIDEST_SPACING = 3


def _symbol(character: str) -> int:
    if "a" <= character <= "z":
        return ord(character) - ord("a") + 1
    return 27 + ord(character) % 5 if unicodedata.category(character)[0] in "LM" else 0


_LOOKUP_CHARS = [chr(code) for code in range(0x2100)]
_SYMBOL = np.array([_symbol(character) for character in _LOOKUP_CHARS], np.uint8)
_CANDIDATE_LETTERS = np.array(
    [
        [*map(ord, HOMOGLYPHS.get(character, "")), 0, 0][:2]
        for character in _LOOKUP_CHARS
    ],
    np.uint8,
)
_IS_PUNCTUATION, _IS_JOINER = (
    np.isin(_LOOKUP_CHARS, list(chars)) for chars in (_PUNCTUATION, _JOINERS)
)
_IS_SIGN = (_CANDIDATE_LETTERS[:, 0] > 0) & ~_IS_PUNCTUATION


@dataclass(frozen=True)
class CharacterModel:
    """Character language model backed by within-word 5-gram counts."""

    grams: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_corpus(cls, docs: DataFrame) -> CharacterModel:
        """Fit on the full `text` of every row. At most 32 ** 5 rows are collected, regardless of corpus size."""

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ngrams = np.zeros(0, np.uint32)
            counts = np.zeros(0)
            for batch in batches:
                for chunk in text_slices(batch["text"], 2**21):
                    chunk_ngrams, chunk_counts = np.unique(
                        _char_ngrams(batch["text"][chunk].to_pylist()),
                        return_counts=True,
                    )
                    ngrams, counts = _sum_ngram_counts(
                        np.append(ngrams, chunk_ngrams), np.append(counts, chunk_counts)
                    )
            yield pa.record_batch(
                {"gram": ngrams.astype(np.int32), "count": counts.astype(np.int64)}
            )

        partial_counts = docs.select("text").mapInArrow(
            count_ngrams, "gram int, count bigint"
        )
        totals = (
            partial_counts.groupBy("gram")
            .agg(F.sum("count").cast("float").alias("count"))
            .toArrow()
            .sort_by("gram")
        )
        return cls(
            totals["gram"].to_numpy().astype(np.uint32),
            totals["count"].to_numpy().astype(float),
        )

    def expecting(self, words: Sequence[str], corpus_fraction: float) -> CharacterModel:
        """Return a model that boosts `words` by adding their n-grams, weighted to `corpus_fraction` of the corpus."""
        ngrams = _char_ngrams(words)
        weight = max(1.0, corpus_fraction * self.counts.sum() / max(len(ngrams), 1))
        return CharacterModel(
            *_sum_ngram_counts(
                np.append(self.grams, ngrams),
                np.append(self.counts, [weight] * len(ngrams)),
            )
        )

    def costs(self) -> np.ndarray:
        """Return the negative log-probability of every possible 5-gram's last symbol, with Witten-Bell smoothing."""

        def to_cost(probability: np.ndarray) -> np.ndarray:
            return np.minimum(
                np.rint(-_COST_UNITS_PER_NAT * np.log(probability)), 127
            ).astype(np.uint8)

        lower_probs = np.full(1, 1 / _SYMBOLS)
        for order in range(1, _ORDER):
            counts = np.bincount(
                self.grams % _SYMBOLS**order, self.counts, _SYMBOLS**order
            ).reshape(-1, _SYMBOLS)
            num_types = np.maximum(np.count_nonzero(counts, axis=1, keepdims=True), 1)
            backoff_probs = np.tile(lower_probs, _SYMBOLS).reshape(counts.shape)
            lower_probs = (
                (counts + num_types * backoff_probs)
                / (counts.sum(axis=1, keepdims=True) + num_types)
            ).ravel()

        context = self.grams >> _BITS
        num_types = np.maximum(np.bincount(context, minlength=len(lower_probs)), 1)
        total = np.bincount(context, self.counts, len(lower_probs)) + num_types
        costs = np.tile(to_cost(lower_probs), _SYMBOLS)
        costs += np.repeat(to_cost(num_types / total), _SYMBOLS)
        costs[self.grams] = to_cost(
            (
                self.counts
                + num_types[context] * lower_probs[self.grams % len(lower_probs)]
            )
            / total[context]
        )
        return costs


def restore(texts: pa.Array, costs: np.ndarray) -> pa.Array:
    """Decode each text using `CharacterModel.costs`. The output is lower-case, with spaces replacing non-letters."""
    codes, text_ends = _code_points(texts.to_pylist())
    symbols = _symbols(codes)
    lattice = _Lattice(codes, symbols, costs)
    restored = np.where(symbols > 0, codes, np.uint32(ord(" ")))
    for chunk in slices_by_weight(lattice.sizes, _POSITIONS_AT_ONCE):
        positions = concat_ranges(lattice.starts[chunk], lattice.sizes[chunk])
        outputs, channel_costs = lattice.arcs(positions)
        best_arcs = _viterbi(
            _symbols(outputs.ravel()).reshape(outputs.shape),
            channel_costs,
            lattice.sizes[chunk],
            costs,
        )
        changed = np.flatnonzero(best_arcs)
        restored[positions[changed]] = outputs[changed, best_arcs[changed]]
    restored[text_ends] = ord("\n")
    decoded_texts = (
        restored[_PAD:].tobytes().decode("utf-32-le").replace("\0", "").split("\n")
    )
    return pa.array(decoded_texts[: len(texts)], pa.string())


class _Lattice:
    """Lattice over possibly obfuscated spans. Each includes its trailing separator, so the word end is scored too."""

    def __init__(self, codes: np.ndarray, symbols: np.ndarray, costs: np.ndarray):
        self._codes, self._letter = codes, symbols > 0
        is_homoglyph = _IS_SIGN.take(codes, mode="clip")
        in_word = self._letter | is_homoglyph
        in_word[:-1] |= _IS_PUNCTUATION.take(codes[:-1], mode="clip") & in_word[1:]
        self._in_word = in_word
        self._repeats = in_word & (codes == np.roll(codes, 1))
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
        )

        self._gap_cost = _gap_costs(codes, symbols, starts, ends, costs)
        self._masks = ends[(codes[ends] == ord(_MASK)) & in_word[ends + 1]]
        self._hidden = _predict_masked_letters(symbols, self._masks, costs)
        mergeable = np.flatnonzero(self._gap_cost[ends] != _NO_ARC)
        starts = np.delete(starts, mergeable + 1)
        ends = np.delete(ends, mergeable) + 1

        # A non-Latin letter only makes a span a candidate when it is adjacent to a Latin letter.
        non_latin = np.flatnonzero(self._letter & is_homoglyph)
        mixed_script = non_latin[
            np.isin(symbols[non_latin - 1], _A_TO_Z)
            | np.isin(symbols[non_latin + 1], _A_TO_Z)
        ]
        ambiguous = np.flatnonzero(
            in_word & ~self._letter | self._repeats | (self._gap_cost != _NO_ARC)
        )
        is_candidate = np.zeros(len(starts), bool)
        is_candidate[
            np.searchsorted(starts, np.append(ambiguous, mixed_script), side="right")
            - 1
        ] = True
        is_candidate &= np.logical_or.reduceat(self._letter, starts)
        starts = starts[is_candidate]
        ends = ends[is_candidate]
        num_segments = -(-(ends - starts) // _LONGEST_LATTICE)
        self.starts = np.repeat(
            starts, num_segments
        ) + _LONGEST_LATTICE * concat_ranges(0, num_segments)
        self.sizes = np.minimum(
            np.repeat(ends, num_segments) - self.starts, _LONGEST_LATTICE
        )

    def arcs(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the outputs and channel costs of each position's four arcs: keep, two substitutions, and delete."""
        codes = self._codes[positions]
        gap_cost = self._gap_cost[positions]
        is_repeat = self._repeats
        outputs = np.zeros((len(positions), 4), np.uint32)
        channel_costs = np.full((len(positions), 4), _NO_ARC, np.int16)
        outputs[:, 0] = np.where(self._letter[positions], codes, ord(" "))
        channel_costs[:, 0], channel_costs[:, _DROP_ARC] = (
            gap_cost == _DROP_SPACING
        ) * _KEEP_SPACING, gap_cost

        homoglyphs = np.flatnonzero(
            self._in_word[positions]
            & (_CANDIDATE_LETTERS[:, 0].take(codes, mode="clip") > 0)
        )
        outputs[homoglyphs, 1:3] = _CANDIDATE_LETTERS[codes[homoglyphs]]
        channel_costs[homoglyphs, 1:3] = np.where(
            outputs[homoglyphs, 1:3] > 0, _AS_LETTER, _NO_ARC
        )
        non_letters = homoglyphs[~self._letter[positions[homoglyphs]]]
        is_digit = (codes[non_letters] >= ord("0")) & (codes[non_letters] <= ord("9"))
        channel_costs[non_letters, 0] = np.where(
            is_digit | self._letter[positions[non_letters] + 1],
            _SIGN_IN_WORD,
            _SIGN_AFTER_WORD,
        )

        masked = np.flatnonzero(np.isin(positions, self._masks))
        outputs[masked, 1:3] = self._hidden[
            np.searchsorted(self._masks, positions[masked])
        ]
        channel_costs[masked, 1:3] = _AS_HIDDEN_LETTER

        repeated = np.flatnonzero(is_repeat[positions])
        is_elongated = (
            is_repeat[positions[repeated] - 1] | is_repeat[positions[repeated] + 1]
        )
        channel_costs[repeated, _DROP_ARC] = np.where(
            is_elongated, _DROP_STRETCHED, _DROP_DOUBLE
        )
        return outputs, channel_costs


def _gap_costs(
    codes: np.ndarray,
    symbols: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    costs: np.ndarray,
) -> np.ndarray:
    """Return the deletion cost of each character between two tokens that could merge into one word.

    Tokens can merge across a joiner, across the gaps in a run of three or more single characters, and across a space
    if both have at most two characters or the model finds a word boundary unlikely there.
    """
    gaps = starts[1:] - ends[:-1]
    max_length = np.maximum((ends - starts)[:-1], (ends - starts)[1:])
    is_spaced = np.pad((max_length == 1) & (gaps <= _WIDEST_SPACING), 1)
    is_spaced[np.searchsorted(starts, np.flatnonzero(codes == ord("\n")))] = False
    is_spaced = is_spaced[1:-1] & (is_spaced[:-2] | is_spaced[2:])
    separators = np.where(gaps == 1, codes[ends[:-1]], 0)
    is_split = (separators == ord(" ")) & (
        (max_length <= 2)
        | (_word_end_penalty(symbols, ends[:-1], costs) > _UNLIKELY_END)
    )
    gap_costs = np.full(len(codes), _NO_ARC, np.int8)
    gap_costs[ends[:-1][is_split | _IS_JOINER.take(separators, mode="clip")]] = (
        _DROP_JOINER
    )
    gap_costs[concat_ranges(ends[:-1][is_spaced], gaps[is_spaced])] = _DROP_SPACING
    return gap_costs


def _predict_masked_letters(
    symbols: np.ndarray, masks: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the two most likely letters for each mask. Arcs for all 26 would multiply the decoder's states.

    The first pass predicts each mask independently; the second conditions on the predictions for preceding masks.
    """
    predicted = symbols.copy()
    is_known = np.ones(len(symbols), bool)
    is_known[masks] = False
    top_letters = np.zeros((len(masks), 2), np.uint8)
    for _ in range(2):
        for chunk in slices_by_weight(
            np.full(len(masks), len(_A_TO_Z)), _POSITIONS_AT_ONCE
        ):
            context, total_cost = np.zeros(
                (2, len(masks[chunk]), len(_A_TO_Z)), np.uint32
            )
            for offset in range(1 - _ORDER, _ORDER):
                positions = (masks[chunk, None] + offset).clip(0, len(symbols) - 1)
                symbol = (
                    _A_TO_Z
                    if offset == 0
                    else (predicted if offset < 0 else symbols)[positions]
                )
                ngram = context << _BITS | symbol
                total_cost += costs[ngram] * (is_known[positions] | (offset == 0))
                context = (ngram & (2**_CONTEXT_BITS - 1)) * (symbol > 0)
            top_letters[chunk] = _A_TO_Z[np.argsort(total_cost, kind="stable")[:, :2]]
        predicted[masks] = top_letters[:, 0]
    return top_letters + (ord("a") - 1)


def _word_end_penalty(
    symbols: np.ndarray, ends: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the cost of ending a word at each of `ends` minus the cost of continuing with the next character."""
    context = np.zeros(len(ends), np.uint32)
    for lag in range(_ORDER - 1, 0, -1):
        symbol = symbols[ends - lag]
        context = (context << _BITS | symbol) * (symbol > 0)
    return (
        costs[context << _BITS].astype(np.int16)
        - costs[context << _BITS | symbols[ends + 1]]
    )


def _viterbi(
    symbols: np.ndarray, channel_costs: np.ndarray, sizes: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the arc at each position of each lattice's minimum-cost path. Decoding is vectorised across lattices."""
    starts = sizes_to_offsets(sizes)[:-1]
    lattice = np.arange(len(sizes))
    context = np.zeros_like(lattice)
    cost = np.zeros_like(lattice)
    backpointers, active = [], lattice
    for step in range(sizes.max()):
        positions = starts[lattice[active]] + step
        state, arc = np.nonzero(channel_costs[positions] != _NO_ARC)
        positions, state = positions[state], active[state]
        lattice = lattice[state]
        context = context[state]
        symbol = symbols[positions, arc]
        ngram = context << _BITS | symbol
        cost = (
            cost[state]
            + channel_costs[positions, arc]
            + costs[ngram] * ((arc != _DROP_ARC) & (ngram > 0))
        )
        context = np.where(
            arc == _DROP_ARC, context, (ngram & (2**_CONTEXT_BITS - 1)) * (symbol > 0)
        )

        key = lattice << _CONTEXT_BITS | context
        order = np.argsort(key << 20 | cost, kind="stable")
        best = order[run_starts(key[order])]
        lattice = lattice[best]
        context = context[best]
        cost = cost[best]
        at_end = sizes[lattice] == step + 1
        finished = np.flatnonzero(at_end)
        active = np.flatnonzero(~at_end)
        finished = finished[np.lexsort((cost[finished], lattice[finished]))]
        backpointers.append(
            (
                state[best],
                positions[best],
                arc[best],
                finished[run_starts(lattice[finished])],
            )
        )

    best_arcs = np.zeros(len(symbols), np.int64)
    states = np.zeros(0, np.int64)
    for previous, positions, arcs, final_states in reversed(backpointers):
        states = np.append(states, final_states)
        best_arcs[positions[states]] = arcs[states]
        states = previous[states]
    return best_arcs


def _code_points(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one code point array, delimited and padded by newlines, and each text's end offset.

    Texts are lower-cased and NFKC-normalised, which maps full-width, circled and other styled letters to plain ones.
    """
    normalized = [unicodedata.normalize("NFKC", text or "").lower() for text in texts]
    joined = "\n" * _PAD + "\n".join(normalized) + "\n" * _PAD
    ends = sizes_to_offsets([len(text) + 1 for text in normalized])[1:] + _PAD - 1
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), ends


def _symbols(codes: np.ndarray) -> np.ndarray:
    symbols = _SYMBOL.take(codes, mode="clip")
    out_of_range = np.flatnonzero(codes >= len(_SYMBOL))
    unique_codes, inverse = np.unique(codes[out_of_range], return_inverse=True)
    symbols[out_of_range] = np.array(
        [_symbol(chr(code)) for code in unique_codes], np.uint8
    )[inverse]
    return symbols


def _char_ngrams(texts: Sequence[str | None]) -> np.ndarray:
    """Return the 5-gram ending at each letter and each word end. Context resets at word boundaries."""
    symbols = _symbols(_code_points(texts)[0])
    ngrams = symbols.astype(np.uint32)
    in_word = symbols > 0
    for _ in range(_ORDER - 1):
        ngrams *= in_word
        ngrams[1:] = ngrams[:-1] << _BITS
        ngrams |= symbols
    return ngrams[ngrams > 0]


def _sum_ngram_counts(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(ngrams, kind="stable")
    group_starts = np.flatnonzero(run_starts(ngrams[order]))
    return ngrams[order[group_starts]], np.add.reduceat(counts[order], group_starts)
