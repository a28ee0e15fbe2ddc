import random
from fractions import Fraction

import pytest

from earlytally.llm.jaccard_join import drop_near_duplicates, similar_documents
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    perturb_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def brute_force_jaccard_join(
    docs: list[tuple], n: int, threshold: Fraction
) -> list[tuple]:
    shingle_sets = [
        {tuple(words[i : i + n]) for i in range(max(len(words) - n, 0) + 1)}
        for words in (text.split() for _, text in docs)
    ]
    adjacency = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if j != i and len(left & right) >= threshold * len(left | right)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    labels, prev_labels = [doc_id for doc_id, _ in docs], None
    while labels != prev_labels:
        prev_labels, labels = labels, [
            min(labels[j] for j in (i, *neighbors))
            for i, neighbors in enumerate(adjacency)
        ]
    return [
        (doc_id, len(shingle_sets[i]), labels[i], len(adjacency[i]))
        for i, (doc_id, _) in enumerate(docs)
    ]


@pytest.mark.parametrize(("n", "threshold"), [(5, Fraction(3, 4)), (2, Fraction(3, 5))])
def test_finds_each_pair_once_when_group_spans_many_tiles(spark, n, threshold):
    rng = random.Random(n)
    originals = [generate_text(rng, rng.randint(8, 90)) for _ in range(20)]
    # A third of the documents derive from one text, and a chain of small edits transitively links dissimilar texts.
    texts = [
        perturb_text(rng, text, rng.randint(0, 4))
        for text in rng.choices(originals, [10, *[1] * 19], k=300)
    ]
    texts.append(generate_text(rng, 80))
    for _ in range(40):
        texts.append(perturb_text(rng, texts[-1], 1))
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(80)]
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    result = similar_documents(
        documents(spark, docs).repartition(5), n, float(threshold), cell_nodes=9
    )
    expected = brute_force_jaccard_join(docs, n, threshold)
    assert (
        collect_sorted_rows(result, "doc_id", "n_shingles", "component_id", "n_links")
        == expected
    )
    deduped_df = drop_near_duplicates(
        documents(spark, docs), n, float(threshold), cell_nodes=9
    )
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (doc_id,) for doc_id, _, component, _ in expected if doc_id == component
    ]


def test_similarity_threshold_is_inclusive(spark):
    docs = [(1, "a b c d e f g"), (2, "A b c d e f g h"), (3, "a b c d e f g h i j k")]
    result = similar_documents(
        with_conflicting_columns(documents(spark, docs), "component_id")
    )
    assert collect_sorted_rows(result, "doc_id", "n_shingles", "component_id") == [
        (1, 3, 1),
        (2, 4, 1),
        (3, 7, 3),
    ]
    assert_conflicting_columns_preserved(result.collect())


def test_keeps_one_row_per_component(spark):
    docs = [
        (5, "x y"),
        (2, "X  y"),
        (2, "X  y"),
        (None, "x y"),
        (None, "own"),
        (None, "own"),
        (7, None),
        (7, None),
        (8, " "),
    ]
    input_df = with_conflicting_columns(documents(spark, docs), "identity", "copy")
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, "own"),
        (2, "X  y"),
        (7, None),
        (7, None),
        (8, " "),
    ]
