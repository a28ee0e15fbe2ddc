import numpy as np

from earlytally.llm import decontamination
from earlytally.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    make_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

BENCHMARK_ITEMS = [(9, "Ünï, two"), (10, "two three"), (11, "solo")]
DOCS = [
    (1, "é ÜNï... TWO-three, four"),
    (2, "solo" + " w" * 19),
    (3, "solo" + " w" * 20),
    (4, None),
    (5, "two"),
    (6, "three"),
]


def test_reports_hits_and_items_and_applies_contamination_threshold(spark):
    result = find_contamination(
        with_conflicting_columns(documents(spark, DOCS), "items"),
        make_df(spark, "benchmark", BENCHMARK_ITEMS),
    )
    assert collect_sorted_rows(
        result, "doc_id", "n_words", "n_hit", "items", "hit_spans", "contaminated"
    ) == [
        (1, 5, 3, ["10", "9"], [(2, 18)], True),
        (2, 20, 1, ["11"], [(0, 4)], True),
        (3, 21, 1, ["11"], [(0, 4)], False),
        (4, 0, 0, [], [], False),
        (5, 1, 0, [], [], False),
        (6, 1, 0, [], [], False),
    ]
    assert_conflicting_columns_preserved(result.collect())


def test_removing_documents_or_spans_preserves_schema(spark):
    docs = with_conflicting_columns(documents(spark, DOCS), "contaminated")
    benchmark = make_df(spark, "benchmark", BENCHMARK_ITEMS)
    filtered_df = drop_contaminated(docs, benchmark)
    redacted_df = remove_contaminated_spans(docs, benchmark)
    assert filtered_df.dtypes == redacted_df.dtypes == docs.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == DOCS[2:]
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == [
        (1, "é , four"),
        (2, " w" * 19),
        (3, " w" * 20),
        *DOCS[3:],
    ]


def test_benchmark_above_broadcast_threshold_gives_same_result(spark, odd_corpus):
    docs, benchmark = (
        spark.read.parquet(f"{odd_corpus}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    assert collect_sorted_rows(
        find_contamination(docs, benchmark, broadcast_bytes=5_000)
    ) == collect_sorted_rows(find_contamination(docs, benchmark))


def test_handles_long_text_repeating_ngram_shared_by_many_items(spark):
    benchmark = make_df(
        spark, "benchmark", [(item_id, "Which is true?") for item_id in range(20_000)]
    )
    result = find_contamination(
        documents(spark, [(1, "which is true " * 200_000)]), benchmark
    )
    assert collect_sorted_rows(result.selectExpr("n_hit", "size(items)")) == [
        (600_000, 20_000)
    ]


def test_hash_collisions_do_not_count_as_hits(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "window_hashes",
        lambda hashes, size: np.zeros_like(hashes[size - 1 :]),
    )
    result = find_contamination(
        documents(spark, DOCS), make_df(spark, "benchmark", BENCHMARK_ITEMS)
    )
    assert collect_sorted_rows(result, "doc_id", "n_hit") == [
        (1, 3),
        (2, 1),
        (3, 1),
        (4, 0),
        (5, 0),
        (6, 0),
    ]
