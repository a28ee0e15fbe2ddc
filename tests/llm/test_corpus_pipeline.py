"""Tests for the corpus pipeline. The toxic text in these documents is synthetic test data."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from earlytally.llm.queries import table
from earlytally.llm.sentence_pieces import default_model_path
from tests.llm.support import (
    generate_edge_case_documents,
    generate_text,
    perturb_text,
    with_conflicting_columns,
    write_corpus,
)


def test_each_stage_removes_targeted_documents_and_preserves_clean_ones(
    spark, tmp_path
):
    rng = random.Random(0)
    texts = {
        doc_id: f"{generate_text(rng, 60)}\n{generate_text(rng, 60)}{' idiot' * (doc_id % 5 == 0)}"
        for doc_id in range(200)
    }
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in texts]
    question = generate_text(rng, 20)
    unique_line = generate_text(rng, 30)
    injected_texts = {
        201: f"{generate_text(rng, 50)} 1 d 1 0 t",
        202: texts[1],
        203: f"{unique_line}\n{perturb_text(rng, texts[2].splitlines()[0], 1)}",
        204: texts[3].upper().replace("É", "é").replace("Ü", "ü"),
        205: f"{generate_text(rng, 100)} {question}",
        206: None,
        207: "",
    }
    rows = [
        (doc_id, text, "xx", "web", len(text or ""))
        for doc_id, text in (texts | injected_texts).items()
    ]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, question)]
    )

    docs, removed_ids = (
        with_conflicting_columns(
            table(spark, data_dir, "documents"), "score", "n_lines", "contaminated"
        ),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        prev_docs, docs = docs, spark.read.parquet(f"{data_dir}/{name}")
        assert docs.dtypes == prev_docs.dtypes
        removed_ids[name] = {
            row.doc_id for row in prev_docs.join(docs, "doc_id", "left_anti").collect()
        }
    assert removed_ids == {
        "toxicity": {*range(0, 200, 5), 201},
        "line_dedup": {202},
        "jaccard_join": {204},
        "decontamination": {205},
    }

    expected = {doc_id: text for doc_id, text in texts.items() if doc_id % 5} | {
        203: unique_line,
        206: "",
        207: "",
    }
    assert dict(docs.select("doc_id", "n_chars").collect()) == {
        doc_id: len(text) for doc_id, text in expected.items()
    }
    decode = SentencePieceProcessor(model_file=default_model_path()).decode
    assert {
        row.doc_id: decode(row.samples[0].ids)
        for row in corpus_pipeline.tokenize(spark, docs, data_dir).collect()
    } == expected


@pytest.mark.parametrize(
    ("tables", "most"),
    [("odd_corpus", len(generate_edge_case_documents())), ("empty_corpus", 0)],
)
def test_pipeline_handles_edge_case_and_empty_tables(spark, request, tables, most):
    rows = corpus_pipeline.run(spark, request.getfixturevalue(tables)).collect()
    assert min(most, 1) <= len(rows) <= most and all(row.round_trip for row in rows)
