import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from earlytally.llm.piece_lattice import Vocabulary
from earlytally.llm.sentence_pieces import (
    decode_pieces,
    default_model_path,
    sample_segmentations,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_file=default_model_path())


def all_segmentations(
    processor: SentencePieceProcessor, text: str, alpha: float
) -> dict[tuple, float]:
    def segment(suffix: str) -> list[tuple]:
        prefixes = [
            (size, processor.piece_to_id(suffix[:size]))
            for size in range(1, len(suffix) + 1)
        ]
        return (
            [
                (piece_id, *tail)
                for size, piece_id in prefixes
                if piece_id
                for tail in segment(suffix[size:])
            ]
            if suffix
            else [()]
        )

    log_probs = Vocabulary.load(default_model_path()).log_probs
    weights = {
        ids: math.exp(alpha * log_probs[list(ids)].sum())
        for ids in segment(f" {text}".replace(" ", "▁"))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_samples_are_distinct_and_round_trip_through_sentencepiece(spark, processor):
    docs = [
        *generate_edge_case_documents(),
        (1, "  two  spaces  "),
        (2, "<s> <0x41> 漢字𐍈\r\n"),
    ]
    rows = sample_segmentations(
        with_conflicting_columns(documents(spark, docs), "samples", "row_seed")
    ).collect()
    assert len(rows) == len(docs)
    for row in rows:
        assert row.round_trip and {
            processor.decode(sample.ids) for sample in row.samples
        } == {row.text or ""}
        assert len({tuple(sample.ids) for sample in row.samples}) == len(row.samples)
        assert len(row.samples) == 3 or len(row.text or "") < 130
        assert all(-math.inf < sample.log_inclusion <= 0 for sample in row.samples)
    assert_conflicting_columns_preserved(rows)


def test_large_k_returns_all_segmentations_with_probabilities(spark, processor):
    samples = (
        sample_segmentations(documents(spark, [(1, "other one")]), k=1_000)
        .first()
        .samples
    )
    expected = all_segmentations(processor, "other one", alpha=0.5)
    assert len(samples) == len(expected) and {
        sample.log_inclusion for sample in samples
    } == {0}
    assert {
        tuple(sample.ids): math.exp(sample.log_prob) for sample in samples
    } == pytest.approx(expected)


def test_distribution_matches_sampling_without_replacement(spark, processor):
    num_draws = 20_000
    probs = all_segmentations(processor, "the at", alpha=0.1)
    rows = sample_segmentations(
        spark.range(num_draws).selectExpr("id AS doc_id", "'the at' AS text"), alpha=0.1
    ).collect()
    first_counts, second_counts = (
        Counter(tuple(row.samples[i].ids) for row in rows) for i in (0, 1)
    )
    weighted_counts = Counter()
    for sample in (sample for row in rows for sample in row.samples):
        weighted_counts[tuple(sample.ids)] += math.exp(
            sample.log_prob - sample.log_inclusion
        )
    for ids, prob in probs.items():
        second_prob = sum(
            first_prob * prob / (1 - first_prob)
            for first_ids, first_prob in probs.items()
            if first_ids != ids
        )
        assert first_counts[ids] / num_draws == pytest.approx(prob, abs=0.01)
        assert second_counts[ids] / num_draws == pytest.approx(second_prob, abs=0.01)
        assert weighted_counts[ids] / num_draws == pytest.approx(prob, abs=0.01)


def test_sampling_depends_on_key_and_seed_but_not_partitioning(spark):
    docs_df = documents(
        spark, [(doc_id, "the same words in every row " * 20) for doc_id in range(30)]
    )
    baseline = collect_sorted_rows(sample_segmentations(docs_df.coalesce(1)))
    assert (
        collect_sorted_rows(sample_segmentations(docs_df.repartition(7)))
        == baseline
        != collect_sorted_rows(sample_segmentations(docs_df, seed=1))
    )
    assert len({tuple(samples[0].ids) for _, _, samples, _ in baseline}) == 30


def test_decoding_round_trips_text_and_handles_invalid_ids(spark, processor):
    docs = [(1, "a literal ▁ survives"), (2, " é😀")]
    ids_df = sample_segmentations(documents(spark, docs)).select(
        "doc_id", F.col("samples")[0].ids.alias("ids")
    )
    assert collect_sorted_rows(decode_pieces(ids_df), "doc_id", "text") == docs
    edge_cases = [
        (1, None),
        (2, []),
        (3, [1, *processor.encode("ok"), None, -1, 10**6, 2]),
        (4, [processor.piece_to_id("<0xFF>")]),
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(edge_cases, "row int, ids array<int>")
    )
    assert collect_sorted_rows(decoded_df, "row", "text") == [
        (1, ""),
        (2, ""),
        (3, "ok"),
        (4, "\ufffd"),
    ]
