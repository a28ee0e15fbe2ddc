"""Toxicity detection tests. All insults and their obfuscated variants are synthetic test data."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from earlytally.llm import deobfuscation, queries
from earlytally.llm.deobfuscation import restore
from earlytally.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    make_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import data_folder, collect_sorted_rows

INSULTS = ("idiot", "worthless", "stupid", "loser", "fool")
OBFUSCATIONS = (
    lambda word: word.translate(str.maketrans("ioest", "10357")),
    lambda word: word.replace("s", "$").replace("i", "!").upper(),
    " ".join,
    ".".join,
    lambda word: f"{word[:3]} {word[3:]}",
    lambda word: "-".join(word.replace("o", "0")),
    lambda word: "".join(
        letter * 4 if letter in "aeious" else letter for letter in word
    ),
    lambda word: f"{word[:2]}\u200b{word[2:]}!!!",
    lambda word: " ".join(word[i : i + 2] for i in range(0, len(word), 2)),
    lambda word: f"{word[:2]}*{word[3:]}",
    lambda word: word.translate(str.maketrans("eop", "еор")),
    lambda word: word.upper().translate(str.maketrans("EIOT", "ΕΙΟΤ")),
    lambda word: "".join(chr(ord(letter) - ord("a") + ord("ａ")) for letter in word),
)


def make_labelled_corpus() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(0)
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(900)]
    return [
        (
            doc_id,
            f"{generate_text(rng, 30)} {rng.choice(INSULTS) * toxic} {generate_text(rng, 30)}",
        )
        for doc_id, toxic in labels
    ], labels


@pytest.fixture(scope="module")
def model(spark):
    docs, labels = make_labelled_corpus()
    return train_toxicity(documents(spark, docs), make_df(spark, "labels", labels))


def test_restores_obfuscated_words_and_preserves_clean_words(model):
    costs = model.characters.costs()
    rng = random.Random(1)
    obfuscated = [
        f"bace {obfuscate(word)} difo" for word in INSULTS for obfuscate in OBFUSCATIONS
    ]
    expected = [["bace", word, "difo"] for word in INSULTS for _ in OBFUSCATIONS]
    assert [
        text.split() for text in restore(pa.array(obfuscated), costs).to_pylist()
    ] == expected
    words = [
        word
        for word in generate_text(rng, 3_000).split()
        if "lll" not in word and "sss" not in word
    ]
    assert np.mean(np.array(restore(pa.array(words), costs)) == words) > 0.99


def test_fills_only_masking_asterisks_and_preserves_non_latin_words(model):
    cases = {
        "st*p*d l*s*r": "stupid loser",
        "w*rthl*ss": "worthless",
        "i*d*i*o*t": "idiot",
        "*bace* **difo** 2*3": "bace difo",
        "сорока και": "сорока και",
        "*": "",
    }
    restored = restore(pa.array(list(cases)), model.characters.costs()).to_pylist()
    assert [" ".join(text.split()) for text in restored] == list(cases.values())


def test_deobfuscation_is_independent_of_batching(model):
    costs = model.characters.costs()
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("idotsl01*  .\nоѕ!", k=rng.randint(0, 40)))
        for _ in range(200)
    ]
    texts[100:100] = ["a*" * 40_000, None]
    unbatched = [
        restore(pa.array([text], pa.string()), costs)[0].as_py() for text in texts
    ]
    assert restore(pa.array(texts), costs).to_pylist() == unbatched


def test_viterbi_finds_minimum_cost_path(model):
    rng = np.random.default_rng(0)
    costs = model.characters.costs()
    lengths = rng.integers(1, 8, 40)
    symbols = rng.integers(0, 12, (lengths.sum(), 4))
    channel_costs = rng.choice([-1, -1, 0, 9, 30], (lengths.sum(), 4))
    channel_costs[:, 0] = 5

    def compute_path_cost(positions: range, arcs: tuple[int, ...]) -> int:
        total = context = 0
        for pos, arc in zip(positions, arcs):
            total += channel_costs[pos, arc]
            if arc != 3:
                ngram = context * 32 + symbols[pos, arc]
                total = total + int(costs[ngram]) * (ngram > 0)
                context = ngram % 32**4 * (symbols[pos, arc] > 0)
        return total

    best_arcs = deobfuscation._viterbi(symbols, channel_costs, lengths, costs)
    for positions in map(range, lengths.cumsum() - lengths, lengths.cumsum()):
        all_paths = product(
            *(np.flatnonzero(channel_costs[pos] >= 0) for pos in positions)
        )
        assert compute_path_cost(positions, best_arcs[positions]) == min(
            compute_path_cost(positions, arcs) for arcs in all_paths
        )


def test_detects_obfuscated_insult_at_end_of_long_document(spark, model):
    assert sorted(model.lexicon) == sorted(INSULTS)
    clean_text = generate_text(random.Random(2), 150_000)
    docs = [
        (1, clean_text),
        (2, f"{clean_text} 1 d 1 0 t"),
        (3, None),
        (3, None),
        (None, ""),
        (4, "a1" * 50_000),
        (5, "İ😀\x00"),
    ]
    input_df = with_conflicting_columns(documents(spark, docs), "score")
    scored_rows = score_toxicity(input_df, model).collect()
    assert [row.doc_id for row in scored_rows if row.score >= 0.5] == [2]
    assert [row.score for row in scored_rows if not row.text] == pytest.approx(
        [model.base_rate] * 3
    )
    assert_conflicting_columns_preserved(scored_rows)
    assert collect_sorted_rows(drop_toxic(input_df, model)) == collect_sorted_rows(
        input_df.filter("NOT doc_id <=> 2")
    )


def test_precision_and_recall_on_held_out_documents(spark):
    data_dir = data_folder("sf0.1")
    held_out_df = (
        queries.toxicity(spark, data_dir)
        .filter("held_out")
        .join(queries.table(spark, data_dir, "labels"), "doc_id")
    )
    true_positives, predicted_positives, actual_positives = held_out_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives >= 0.93 * actual_positives
        and true_positives >= 0.93 * predicted_positives
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs, labels = make_labelled_corpus()
    baseline = collect_sorted_rows(
        queries.toxicity(spark, write_corpus(tmp_path, documents=docs, labels=labels))
    )
    flipped_labels = [
        (doc_id, toxic ^ held_out)
        for (doc_id, toxic), (_, held_out, *_) in zip(labels, baseline)
    ]
    assert (
        collect_sorted_rows(
            queries.toxicity(
                spark, write_corpus(tmp_path, documents=docs, labels=flipped_labels)
            )
        )
        == baseline
    )
