"""Encode texts as distinct, randomly sampled SentencePiece segmentations, and decode ids back to text.

Adding Gumbel noise to the log probability of every segmentation and taking the top k samples them without replacement
(Kool, van Hoof and Welling, "Stochastic beams and where to find them", 2019). A* search finds the top k without
enumerating the rest: its priority queue holds sets of segmentations keyed by their maximum perturbed score, which is
sampled top-down (Maddison, Tarlow and Minka, "A* sampling", 2014).
"""

from __future__ import annotations

import heapq
import math
import os
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlytally.llm.arrays import (
    list_array,
    hash64,
    sizes_to_offsets,
    sizes_to_row_indices,
    row_sums,
)
from earlytally.llm.batches import with_batch_columns
from earlytally.llm.columns import PassthroughColumns, columns_by_name
from earlytally.llm.piece_lattice import END, Lattice, Vocabulary

_SAMPLES_SCHEMA = "samples array<struct<ids: array<int>, log_prob: double, log_inclusion: double>>, round_trip boolean"


def default_model_path() -> str:
    """Return the path of the public SentencePiece model in the directory set by the TOKENIZER_DIR env variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sample_segmentations(
    docs: DataFrame,
    model_path: str | None = None,
    k: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
    key_col: str = "doc_id",
) -> DataFrame:
    """Add a `samples` column with up to `k` distinct segmentations of the full `text`, in sampling order.

    Each sample has `ids`, `log_prob` and `log_inclusion`, the log probability of being included in the `k` samples.
    Weighting samples by `exp(log_prob - log_inclusion)` gives unbiased estimates over all segmentations. A larger
    `alpha` favors more likely segmentations. `round_trip` is true if every sample decodes to the exact input text.

    Sampling depends only on `seed`, the row's `key_col` value and its text, so task retries and duplicate rows produce
    the same samples. Null keys are treated like any other key. A null or empty text yields one sample with no ids, and
    a text with fewer than `k` segmentations yields all of them. Other columns pass through unless their name collides
    with an output column.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    vocabulary = Vocabulary.load(model_path or default_model_path())

    def encode(texts: pa.Array, row_seeds: pa.Array) -> list:
        seeds = row_seeds.to_numpy().view(np.uint64)
        lattice = Lattice(vocabulary, texts, alpha)
        presampled_paths = [
            lattice.sample(hash64(seeds + np.uint64(sample_index)))
            for sample_index in range(k)
        ]
        samples_by_text = [
            _Search(lattice, presampled_paths, i, seed).run()
            for i, seed in enumerate(seeds.tolist())
        ]

        paths, log_probs, log_inclusions = zip(
            *(sample for samples in samples_by_text for sample in samples)
        )
        ids = list_array(
            sizes_to_offsets([len(path) for path in paths]),
            lattice.piece[np.concatenate(paths)],
        )
        samples = pa.StructArray.from_arrays(
            [ids, log_probs, log_inclusions], ["ids", "log_prob", "log_inclusion"]
        )
        counts = [len(samples) for samples in samples_by_text]
        mismatches = pc.not_equal(
            vocabulary.decode(ids),
            texts.fill_null("").cast(pa.binary()).take(sizes_to_row_indices(counts)),
        )
        return [
            list_array(sizes_to_offsets(counts), samples),
            row_sums(np.asarray(mismatches), sizes_to_offsets(counts)) == 0,
        ]

    passthrough = PassthroughColumns(docs, "text", key_col.lower())
    seeded = passthrough.rows.withColumn("row_seed", F.xxhash64(F.lit(seed), key_col))
    return passthrough.restore(
        with_batch_columns(seeded, "text", _SAMPLES_SCHEMA, encode, "row_seed"),
        columns_by_name("samples", "round_trip"),
    )


def decode_pieces(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode the `ids` column into a `text` column.

    Null ids decode to an empty string. Control and unknown ids are skipped, and invalid UTF-8 bytes become U+FFFD.
    """
    vocabulary = Vocabulary.load(model_path or default_model_path())

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array(
            [
                text.decode(errors="replace")
                for text in vocabulary.decode(ids).to_pylist()
            ],
            pa.string(),
        )

    return df.withColumn("text", decode("ids"))


@dataclass(order=True)
class _Branch:
    """The set of segmentations that share the prefix `path[:step]` and whose next arc is not in `taken`."""

    negated_score: float
    path: np.ndarray = field(compare=False)
    step: int = field(compare=False)
    taken: list[int] = field(compare=False)


class _Search:
    """Gumbel-perturbed A* search for a single text, where `text` is its index in the batch.

    The top-scoring segmentation in a branch is simply a random sample from that branch. Words are independent, so
    after the word where it diverges, the n-th result reuses the n-th of the batch's `presampled_paths`.
    """

    def __init__(
        self,
        lattice: Lattice,
        presampled_paths: list[tuple[np.ndarray, np.ndarray]],
        text: int,
        seed: int,
    ):
        self._lattice = lattice
        self._descents = presampled_paths
        self._random = np.random.default_rng(seed)
        self._first_word, self._end_word = lattice.first_word[text : text + 2]
        self._agenda: list[_Branch] = []

    def run(self) -> list[tuple[np.ndarray, float, float]]:
        """Return the arcs, log probability and log inclusion probability of each sample."""
        path = self._descent(0, self._first_word)
        samples = [(path, self._branch_off(path, 0, [], self._random.gumbel()))]
        while self._agenda and len(samples) < len(self._descents):
            branch = heapq.heappop(self._agenda)
            path = self._best_of(branch, len(samples))
            samples.append(
                (
                    path,
                    self._branch_off(
                        path, branch.step, branch.taken, -branch.negated_score
                    ),
                )
            )
        threshold = -self._agenda[0].negated_score if self._agenda else -math.inf
        return [
            (path, log_prob, _log_inclusion(log_prob - threshold))
            for path, log_prob in samples
        ]

    def _descent(self, sample_index: int, start_word: int) -> np.ndarray:
        arcs, offsets = self._descents[sample_index]
        return arcs[offsets[start_word] : offsets[self._end_word]]

    def _arcs_from(self, node: int, excluded: list[int]) -> list[int]:
        return [
            arc
            for arc in range(*self._lattice.first_arc[node : node + 2].tolist())
            if arc not in excluded
        ]

    def _best_of(self, branch: _Branch, sample_index: int) -> np.ndarray:
        lattice = self._lattice
        prefix = branch.path[: branch.step]
        node = lattice.source[branch.path[branch.step]]
        word_suffix = []
        while node != END:
            arcs = self._arcs_from(node, branch.taken)
            word_suffix.append(
                arcs[
                    (
                        lattice.log_prob[arcs] + self._random.gumbel(size=len(arcs))
                    ).argmax()
                ]
            )
            node = lattice.target[word_suffix[-1]]
        next_word = (
            self._first_word + np.count_nonzero(lattice.target[prefix] == END) + 1
        )
        return np.concatenate(
            (prefix, word_suffix, self._descent(sample_index, next_word))
        )

    def _branch_off(
        self, path: np.ndarray, step: int, excluded: list[int], score: float
    ) -> float:
        """Split and enqueue the rest of the branch whose best `path` has `score`. Return the path's log probability."""
        if not len(path):
            return 0.0
        lattice = self._lattice
        excluded = [*excluded, int(path[step])]
        log_probs = lattice.log_prob[path]
        cum_log_probs = log_probs.cumsum()
        log_masses = lattice.log_prob_of_others[path[step:]]
        log_masses[0] = np.logaddexp.reduce(
            lattice.log_prob[self._arcs_from(lattice.source[path[step]], excluded)]
        )
        scores = (
            log_masses
            + (cum_log_probs - log_probs)[step:]
            - np.log(self._random.standard_exponential(len(log_masses)))
        )

        # Enqueue only the top k branches, since the search ends before it could visit any others.
        for _ in self._descents:
            best_index = int(scores.argmax())
            if scores[best_index] > -math.inf:
                negated_truncated_score = float(
                    np.logaddexp(-score, -scores[best_index])
                )
                child_excluded = (
                    [int(path[step + best_index])] if best_index else excluded
                )
                heapq.heappush(
                    self._agenda,
                    _Branch(
                        negated_truncated_score, path, step + best_index, child_excluded
                    ),
                )
                scores[best_index] = -math.inf
        return float(cum_log_probs[-1])


def _log_inclusion(margin: float) -> float:
    """Return the log probability that a Gumbel variable exceeds a threshold `margin` below its location."""
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(min(margin, 30))))
