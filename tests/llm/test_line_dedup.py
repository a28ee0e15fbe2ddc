import random
from itertools import combinations

import pyarrow as pa
import pytest

from earlytally.llm.line_dedup import LineSimilarity, drop_repeated_lines
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    perturb_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def shingles(line: str) -> set[str]:
    return {line[i : i + 8] for i in range(max(len(line) - 7, 1))}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def brute_force_line_dedup(docs: list[tuple]) -> list[tuple]:
    lines = {
        (doc_id, i): line
        for doc_id, text in docs
        for i, line in enumerate(text.split("\n"))
        if line.strip()
    }
    shingle_sets = {line_id: shingles(line) for line_id, line in lines.items()}
    component = {line_id: {line_id} for line_id in lines}
    for left, right in combinations(lines, 2):
        if (
            component[left] is not component[right]
            and jaccard(shingle_sets[left], shingle_sets[right]) >= 0.75
        ):
            merged = component[left] | component[right]
            component.update(dict.fromkeys(merged, merged))
    duplicates = {line_id for line_id in lines if line_id != min(component[line_id])}
    return [
        (
            doc_id,
            "\n".join(
                line
                for i, line in enumerate(text.split("\n"))
                if (doc_id, i) not in duplicates
            ),
        )
        for doc_id, text in docs
    ]


@pytest.mark.parametrize("cell_nodes", [7, 512])
def test_keeps_first_line_of_each_connected_component(spark, cell_nodes):
    rng = random.Random(3)
    originals = [generate_text(rng, rng.randint(3, 40)) for _ in range(30)]
    # A third of all lines derive from the first original.
    sources = rng.choices(originals, [15, *[1] * 29], k=600)
    lines = [perturb_text(rng, line, rng.randint(0, 2)) for line in sources] + [
        "",
        " ",
        "ab",
        "ab",
        "ab.",
    ] * 4
    rng.shuffle(lines)
    docs = [(doc_id, "\n".join(lines[doc_id::100])) for doc_id in range(100)]
    result_df = drop_repeated_lines(
        documents(spark, docs).repartition(5), cell_nodes=cell_nodes
    )
    assert collect_sorted_rows(result_df, "doc_id", "text") == brute_force_line_dedup(
        docs
    )


def test_lsh_banding_finds_pairs_just_above_threshold():
    rng, pairs = random.Random(4), []
    while len(pairs) < 1500:
        line = generate_text(rng, rng.randint(6, 60))
        perturbed = perturb_text(rng, line, rng.randint(1, 4))
        if 0.75 <= jaccard(shingles(line), shingles(perturbed)) < 0.8:
            pairs.append((line, perturbed))
    left, right = (
        LineSimilarity().band_keys(pa.array(side))[1] for side in zip(*pairs)
    )
    assert (left == right).any(axis=1).mean() >= 0.995
    assert not (left[1:] == right[:-1]).any()


def test_handles_edge_case_rows(spark):
    long_line = generate_text(random.Random(5), 30_000)
    docs = [
        (1, "same\n\nsame"),
        (1, "same\n\nsame"),
        (2, None),
        (3, ""),
        (None, "same\nown"),
        (4, long_line),
    ]
    result_df = drop_repeated_lines(
        with_conflicting_columns(
            documents(spark, [*docs, (5, f"{long_line}!")]), "n_lines"
        )
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "n_lines", "n_lines_removed"
    ) == [
        (None, "own", 2, 1),
        (1, "same\n", 2, 1),
        (1, "same\n", 2, 1),
        (2, None, 0, 0),
        (3, "", 0, 0),
        (4, long_line, 1, 0),
        (5, "", 1, 1),
    ]
    assert_conflicting_columns_preserved(result_df.collect())


def test_empty_table(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []
