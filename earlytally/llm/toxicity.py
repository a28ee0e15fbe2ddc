"""Toxicity scoring of documents after deobfuscation.

The classifier is a noisy-OR model over a lexicon of words and stems learned from labelled documents. A few toxic terms
therefore count as much in a long text as in a short one, and the lexicon explains why a document was rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlytally.llm.arrays import list_array, run_starts
from earlytally.llm.batches import with_batch_columns, text_slices
from earlytally.llm.columns import PassthroughColumns
from earlytally.llm.deobfuscation import CharacterModel, restore
from earlytally.llm.steps import CheckpointStore
from earlytally.llm.words import Words, window_hashes

_STEM_LENGTHS = (8, 7, 6, 5, 4)
# Candidate terms must be at least this many times as frequent in toxic examples as in clean ones.
_MIN_LIFT = 4
# Select high-precision terms first, then lower the threshold only for toxic documents that are not yet covered.
_PURITY_THRESHOLDS = (0.97, 0.85, 0.7, 0.5)
# Toxic words are obfuscated far more often than others, so the decoder's prior gives lexicon terms this share of the
# text. This only applies to terms strong enough to flag a document of this length on their own.
_LEXICON_SHARE, _PAGE_CHARS = 0.05, 2_000
# Without independent evidence for a term in the training data, a whole word is presumed toxic and a stem is not.
_WORD_PRIOR, _STEM_PRIOR = 0.9, 0.2
_EM_ITERATIONS = 200
_HITS_SCHEMA = "example bigint, toxic boolean, length int, terms array<int>"


class Term(NamedTuple):
    """The odds that a matching word is non-toxic, modelled as `fixed + per_character * document length`.

    A term that also occurs in clean documents matches by chance in proportion to document length, so it is weaker
    evidence in a long text.
    """

    fixed: float
    per_character: float


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier. `lexicon` contains whole words and stems, which end in `*`.

    A word that matches several terms is scored by the most specific one. `base_rate` is the probability that a document
    with no matches is toxic.
    """

    characters: CharacterModel
    lexicon: dict[str, Term]
    base_rate: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 5_000,
) -> ToxicityModel:
    """Fit the character model on all `docs` and the classifier on `labels`, which has columns `(doc_id, toxic)`.

    The classifier trains on at most `max_examples` labelled documents, sampled by id hash, and selects its lexicon from
    at most `max_terms` candidates. Null labels and ids are ignored, conflicting labels resolve to toxic, and
    near-duplicates count as one example. Without toxic examples, the lexicon is empty and nothing is rejected.
    """
    char_model = CharacterModel.of_corpus(docs)
    costs = docs.sparkSession.sparkContext.broadcast(char_model.costs())

    def preprocess(texts: pa.Array) -> list:
        deobfuscated = restore(texts, costs.value)
        return [deobfuscated, _min_hashes(deobfuscated)]

    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    sample = doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    labelled = labelled.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    preprocessed = with_batch_columns(
        labelled, "text", "text string, sketch bigint", preprocess
    )
    examples = preprocessed.groupBy("sketch", "toxic").agg(
        F.min("text").alias("text"), F.xxhash64(F.min("doc_id")).alias("example")
    )

    with CheckpointStore(docs.sparkSession, "toxicity") as checkpoints:
        examples = checkpoints.store(examples)
        costs.unpersist()
        n_toxic, n_clean = examples.select(
            F.count_if("toxic"), F.count_if(~F.col("toxic"))
        ).first()
        counts = examples.mapInArrow(
            _count_terms, "term string, toxic bigint, clean bigint"
        )
        counts = counts.groupBy("term").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
        candidates = counts.filter(
            f"toxic >= 2 AND toxic * {n_clean} >= clean * {_MIN_LIFT * n_toxic}"
        )
        candidates = candidates.orderBy(F.expr("clean / 2 - toxic"), "term")
        terms = candidates.limit(max_terms).toArrow()["term"].combine_chunks()
        hits = examples.mapInArrow(
            lambda batches: _list_hits(batches, terms), _HITS_SCHEMA
        )
        hits = hits.orderBy("example", "terms").toArrow()

    vocabulary = terms.to_pylist()
    is_toxic = hits["toxic"].to_numpy()
    example_idx = np.unique(hits["example"].to_numpy(), return_inverse=True)[1]
    matches = (
        hits["terms"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(_STEM_LENGTHS) + 1)
    )
    selected = _choose_terms(
        vocabulary, example_idx, is_toxic, matches, n_toxic, n_clean
    )
    term_idx = _most_specific_match(
        np.where(np.append(selected, False)[matches], matches, -1)
    )
    hit_columns = (
        column[term_idx >= 0]
        for column in (example_idx, is_toxic, hits["length"].to_numpy(), term_idx)
    )
    lexicon, base_rate = _fit_noisy_or(vocabulary, *hit_columns, n_toxic, n_clean)
    strong_terms = [
        term.rstrip("*")
        for term, odds in lexicon.items()
        if odds.fixed + odds.per_character * _PAGE_CHARS < 1
    ]
    return ToxicityModel(
        char_model.expecting(strong_terms, _LEXICON_SHARE), lexicon, base_rate
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` between 0 and 1, computed only from each row's full `text`.

    Null and empty texts get the model's base rate. Rows are scored independently, and identical texts get identical
    scores. Other columns pass through, but an existing `score` column is replaced.
    """
    costs = docs.sparkSession.sparkContext.broadcast(model.characters.costs())
    terms = pa.array(list(model.lexicon), pa.string())
    log_clean_prior = np.log1p(-model.base_rate)
    fixed, per_character = np.array(list(model.lexicon.values())).reshape(-1, 2).T

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        deobfuscated = restore(texts, costs.value)
        text_idx, matches = _match_terms(deobfuscated, terms)
        term_idx = _most_specific_match(matches)
        lengths = pc.utf8_length(deobfuscated).to_numpy()
        log_clean_probs = -np.log1p(
            1 / (fixed[term_idx] + per_character[term_idx] * lengths[text_idx])
        )
        order = np.lexsort((log_clean_probs, text_idx))
        return [
            -np.expm1(
                log_clean_prior
                + np.bincount(text_idx[order], log_clean_probs[order], len(texts))
            )
        ]

    return with_batch_columns(docs, "text", "score double", score_batch)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, unchanged."""
    passthrough = PassthroughColumns(docs, "text")
    return passthrough.restore(
        score_toxicity(passthrough.rows, model).filter(F.col("score") < threshold)
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(left << 32 | right)
    pairs = pairs[run_starts(pairs)]
    return pairs >> 32, pairs & (2**32 - 1)


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Return the distinct (text index, word index) pairs and the forms of each word.

    The forms are the word itself, then its stems from longest to shortest. A stem is null if the word is too short.
    """
    tokens = pc.ascii_split_whitespace(texts)
    words = tokens.flatten().dictionary_encode()
    lengths = pc.utf8_length(words.dictionary).to_numpy()
    null_string = pa.scalar(None, pa.string())
    forms = [pc.if_else(lengths > 0, words.dictionary, null_string)]
    for length in _STEM_LENGTHS:
        stems = pc.utf8_replace_slice(words.dictionary, length, 2**31 - 1, "*")
        forms.append(pc.if_else(lengths >= length, stems, null_string))
    return (
        *_distinct_pairs(
            tokens.value_parent_indices().to_numpy(), words.indices.to_numpy()
        ),
        forms,
    )


def _match_terms(texts: pa.Array, terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct matching word in a text, return the text index and a term index per form (-1 if unmatched)."""
    text_idx, word_idx, forms = _extract_terms(texts)
    matches = np.stack(
        [pc.index_in(form, terms).fill_null(-1).to_numpy() for form in forms], axis=1
    )
    has_match = (matches >= 0).any(axis=1)[word_idx]
    return text_idx[has_match], matches[word_idx[has_match]]


def _most_specific_match(matches: np.ndarray) -> np.ndarray:
    return matches[np.arange(len(matches)), (matches >= 0).argmax(axis=1)]


def _min_hashes(texts: pa.Array) -> np.ndarray:
    """Compute each text's MinHash over five-word shingles, or over the whole text if it is shorter.

    Near-duplicates usually get the same value.
    """
    words = Words(texts)
    hashes = words.hashes()
    text_hashes = (
        hashes[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    )
    return np.array(
        [
            window_hashes(h, min(len(h), 5)).view(np.int64).min(initial=2**63 - 1)
            for h in text_hashes
        ]
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for examples in (
        batch[chunk] for batch in batches for chunk in text_slices(batch["text"], 2**22)
    ):
        text_idx, word_idx, forms = _extract_terms(examples["text"])
        is_toxic = examples["toxic"].to_numpy(zero_copy_only=False)
        for form in forms:
            terms = form.dictionary_encode(null_encoding="encode")
            doc_idx, term_idx = _distinct_pairs(
                text_idx, terms.indices.to_numpy()[word_idx]
            )
            counts = (
                np.bincount(
                    term_idx[is_toxic[doc_idx] == label],
                    minlength=len(terms.dictionary),
                )
                for label in (True, False)
            )
            yield pa.record_batch(
                [terms.dictionary, *counts], ["term", "toxic", "clean"]
            ).drop_null()


def _list_hits(
    batches: Iterator[pa.RecordBatch], terms: pa.Array
) -> Iterator[pa.RecordBatch]:
    for examples in (
        batch[chunk] for batch in batches for chunk in text_slices(batch["text"])
    ):
        text_idx, matches = _match_terms(examples["text"], terms)
        hits = (
            examples.select(["example", "toxic"])
            .append_column("length", pc.utf8_length(examples["text"]))
            .take(text_idx)
        )
        yield hits.append_column(
            "terms",
            list_array(
                matches.shape[1] * np.arange(len(text_idx) + 1), matches.ravel()
            ),
        )


def _choose_terms(
    terms: list[str],
    example_idx: np.ndarray,
    is_toxic: np.ndarray,
    matches: np.ndarray,
    n_toxic: int,
    n_clean: int,
) -> np.ndarray:
    """Greedily select the lexicon and return it as a boolean mask over `terms`.

    A term must cover more toxic examples than the best of many candidates would by chance.
    """

    def log_likelihood(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
        return sum(
            count * np.log(np.maximum(count, 1) / np.maximum(toxic + clean, 1))
            for count in (toxic, clean)
        )

    def gain(toxic_freq: np.ndarray, n_uncovered: int) -> np.ndarray:
        split_ll = log_likelihood(toxic_freq, clean_freq) + log_likelihood(
            n_uncovered - toxic_freq, n_clean - clean_freq
        )
        return split_ll - log_likelihood(n_uncovered, n_clean)

    def get_postings(label: bool) -> tuple[np.ndarray, np.ndarray]:
        word_idx, form_idx = np.nonzero((matches >= 0) & (is_toxic == label)[:, None])
        return _distinct_pairs(example_idx[word_idx], matches[word_idx, form_idx])

    (example_idx, term_idx), clean_freq = get_postings(True), np.bincount(
        get_postings(False)[1], minlength=len(terms)
    )
    min_gain = np.log(max(n_toxic + n_clean, 1)) + 2
    is_word = np.array([not term.endswith("*") for term in terms], bool)
    # When terms cover the same examples, break the tie in favour of the most specific one.
    specificity = 1e-6 * np.where(
        is_word, _STEM_LENGTHS[0] + 2, [len(term) for term in terms]
    )

    # Keep highly significant terms even if they only ever co-occur with other toxic terms.
    toxic_freq = np.bincount(term_idx, minlength=len(terms))
    significant = gain(toxic_freq, n_toxic) > 1.5 * min_gain
    selected, n_uncovered = np.zeros(len(terms), bool), n_toxic
    for purity in _PURITY_THRESHOLDS:
        while len(term_idx):
            toxic_freq = np.bincount(term_idx, minlength=len(terms))
            gains = np.where(
                toxic_freq > purity * (toxic_freq + clean_freq),
                gain(toxic_freq, n_uncovered) + specificity,
                0,
            )
            best = gains.argmax()
            if gains[best] <= min_gain:
                break
            selected[best], n_uncovered = True, n_uncovered - toxic_freq[best]
            uncovered = ~np.isin(example_idx, example_idx[term_idx == best])
            example_idx, term_idx = example_idx[uncovered], term_idx[uncovered]

    # Include the stems of selected terms so that word forms unseen in training get an appropriate weight.
    in_lexicon = np.append(selected | significant, False)
    in_lexicon[matches[np.logical_or.accumulate(in_lexicon[matches], axis=1)]] = True
    return in_lexicon[:-1]


def _fit_noisy_or(
    terms: list[str],
    example_idx: np.ndarray,
    is_toxic: np.ndarray,
    doc_lengths: np.ndarray,
    term_idx: np.ndarray,
    n_toxic: int,
    n_clean: int,
) -> tuple[dict[str, Term], float]:
    """Fit the odds of each term in `term_idx` by expectation maximization, and return them with the base rate."""
    false_neg = n_toxic - len(set(example_idx[is_toxic]))
    true_neg = n_clean - len(set(example_idx[~is_toxic]))
    base_rate = (false_neg + 0.1) / (false_neg + true_neg + 1)
    trials = np.bincount(term_idx, minlength=len(terms))
    probs = prior = np.array(
        [_STEM_PRIOR if term.endswith("*") else _WORD_PRIOR for term in terms]
    )
    for _ in range(_EM_ITERATIONS):
        p_toxic = -np.expm1(
            np.log1p(-base_rate) + np.bincount(example_idx, np.log1p(-probs[term_idx]))
        )
        probs = (
            np.bincount(
                term_idx, is_toxic * probs[term_idx] / p_toxic[example_idx], len(terms)
            )
            + prior
        ) / (trials + 1)

    odds = 1 / probs - 1
    clean_hits = np.bincount(term_idx[~is_toxic], minlength=len(terms))
    median_length = np.median(doc_lengths[~is_toxic]) if clean_hits.any() else 1
    fixed = odds / (clean_hits + 1)
    per_character = odds * clean_hits / (clean_hits + 1) / median_length
    return {
        terms[i]: Term(float(fixed[i]), float(per_character[i]))
        for i in np.flatnonzero(trials)
    }, base_rate
