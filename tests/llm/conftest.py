import random

import pytest

from tests.llm.support import generate_edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Synthetic tables with nulls in every column, duplicate rows and keys, ties, and empty and very long texts."""
    rng = random.Random(1)
    docs = generate_edge_case_documents()
    excerpts = [" ".join(text.split()[3:25]) for _, text in docs[:20] if text]
    vectors = [
        (10 * i, [rng.choice((-1, 0, 0.5, 2)) for _ in range(4)])
        for i in range(-10, 60)
    ]
    invalid_vectors = [
        (1000, None),
        (1050, [1, None, 1, 1]),
        (1100, [float("nan")] * 4),
        (1101, [float("inf")] * 4),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=docs,
        labels=[(doc_id, rng.choice((0, 0, 0, 1, None))) for doc_id, _ in docs],
        benchmark=[
            *enumerate(excerpts),
            (100, "ONE, two!"),
            (100, "ONE, two!"),
            (None, "x x"),
            (101, None),
            (102, "?!"),
        ],
        embeddings=[
            *vectors,
            *invalid_vectors,
            (None, [9, 9, 9, 9]),
            (1150, [0, 0, 0, 0]),
        ],
        pages=[
            (1, None, None),
            (1, None, None),
            (None, "u", ""),
            (2, "u", "<p" * 50_000),
            (3, "u", "<div>" * 50_000),
        ],
        conversations=[
            (1, 0, None, "hi"),
            (1, 1, "assistant", None),
            (1, 1, "assistant", "a"),
            (None, None, "user", ""),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))
