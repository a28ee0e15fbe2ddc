import numpy as np

from earlytally.llm.substring_dedup import CountMin, drop_repeated_passages
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import in_order, collect_sorted_rows


def test_count_min_sketch_never_underestimates_and_filters_most_unique_windows():
    rng = np.random.default_rng(0)
    unique_hashes = rng.choice(2**32, 200_000, replace=False).astype(np.uint32)
    hashes = np.concatenate((unique_hashes, unique_hashes[:1_000]))
    estimates = CountMin().estimates(hashes, np.ones(len(hashes), np.uint32))
    assert (estimates[:1_000] == 2).all() and (estimates[-1_000:] == 2).all()
    assert (estimates[1_000:-1_000] > 1).mean() < 0.003


def test_result_is_exact_with_saturated_sketch_and_small_blocks(spark):
    docs = [
        (doc_id, text)
        for doc_id, text in generate_edge_case_documents(seed=2)
        if doc_id is not None and text is not None
    ]
    tokenized_docs = [(doc_id, text.encode().split()) for doc_id, text in docs]
    first_doc_ids = {}
    for doc_id, words in sorted(tokenized_docs):
        for i in range(len(words) - 6):
            first_doc_ids.setdefault(tuple(words[i : i + 7]), doc_id)

    def drop_duplicate_windows(doc_id: int, words: list[bytes]) -> list[bytes]:
        removed_indices = {
            i + offset
            for i in range(len(words) - 6)
            if first_doc_ids[tuple(words[i : i + 7])] < doc_id
            for offset in range(7)
        }
        return [word for i, word in enumerate(words) if i not in removed_indices]

    actual = drop_repeated_passages(
        documents(spark, docs).repartition(3), 7, CountMin(1, 1), block_bytes=2_000
    )
    actual = in_order(
        (row.doc_id, row.text.encode().split()) for row in actual.collect()
    )
    assert actual == in_order(
        (doc_id, drop_duplicate_windows(doc_id, words))
        for doc_id, words in tokenized_docs
    )


def test_spans_use_code_point_offsets_and_remaining_whitespace_is_preserved(spark):
    docs = [(1, "é b c"), (2, "😀\né  b\tc\nz é b c"), (3, None), (4, "p q r p q r")]
    result_df = drop_repeated_passages(
        with_conflicting_columns(documents(spark, docs), "n_words"), window=3
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "n_words", "n_removed", "removed_spans"
    ) == [
        (1, "é b c", 3, 0, []),
        (2, "😀\n\nz ", 8, 6, [(2, 8), (11, 16)]),
        (3, None, 0, 0, []),
        (4, "p q r p q r", 6, 0, []),
    ]
    assert_conflicting_columns_preserved(result_df.collect())
