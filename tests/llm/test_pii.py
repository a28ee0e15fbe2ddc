"""PII detection tests. All addresses, numbers and credentials are synthetic."""

import random
import re
from hashlib import sha256

import pytest

from earlytally.llm import queries
from earlytally.llm.pii import find_pii, train_pii
from earlytally.llm.pii_examples import generate_synthetic_examples
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    get_query_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_column, in_order, collect_sorted_rows

STRICT_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_strict_spans(text: str | None) -> list[tuple]:
    def is_valid(pii_type: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        if pii_type == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if pii_type == "card":
            luhn_sum = sum(digits[::-2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
            )
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return pii_type == "email" or 9 <= len(digits) <= 15

    spans = [
        (*match.span(), pii_type)
        for pii_type, pattern in STRICT_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(pii_type, match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


@pytest.fixture(scope="module")
def carrier(spark):
    return documents(
        spark,
        [(doc_id, generate_text(random.Random(doc_id), 20)) for doc_id in range(100)],
    )


@pytest.fixture(scope="module")
def model(carrier):
    return train_pii(generate_synthetic_examples(carrier))


def test_spans_marked_certain_match_strict_patterns(spark, model):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+1",
        "(0)",
        "255",
        "256",
        "0001",
        "1.2.3",
        "4111111111111111",
        "000000",
        "é😀",
        "\n",
    ]
    docs = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 30))))
        for doc_id in range(1_500)
    ]
    result_df = find_pii(documents(spark, docs), model)
    assert not any(
        keyword in get_query_plan(result_df)
        for keyword in ("Python", "Pandas", "Arrow", "UDF", "Exchange")
    )
    for row in result_df.collect():
        assert [span[:3] for span in row.spans if span.certain] == find_strict_spans(
            row.text
        )
        covered_offsets = [i for span in row.spans for i in range(span.start, span.end)]
        assert all(
            covered_offsets.count(i) == 1
            for span in row.spans
            if not span.certain
            for i in range(span.start, span.end)
        )
        assert re.sub(r"\[[A-Z]+\]", "", row.redacted) == "".join(
            c for i, c in enumerate(row.text) if i not in covered_offsets
        )


def test_classifies_ambiguous_spans_by_context(spark, model):
    cases = {
        "Please call (415) 555-0132 today": "Please call [PHONE] today",
        "My phone: 4155550132.": "My phone: [PHONE].",
        "Your order 4155550132 has shipped": None,
        "write to jane.doe [at] example [dot] org, thanks": "write to [EMAIL], thanks",
        "SSN: 123-45-6789 on file": "SSN: [SSN] on file",
        "Pay to DE89 3704 0044 0532 0130 00 now": "Pay to [IBAN] now",
        'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" and': 'token = "[SECRET]" and',
        "fixed in commit 04dbebab91ab85687d33eeaaf9ac699e1188f962 and": None,
        "from 2001:db8:85a3::8a2e:370 today": "from [IP] today",
        "card number 4111 1111 1111 1112 ok": "card number [CARD] ok",
        "a plain 4111111111111112 here": None,
        "On 2024-03-15 at 12:30:45, version 2.0 cost 1 250 000.": None,
    }
    actual = dict(
        find_pii(documents(spark, enumerate(cases)), model)
        .select("text", "redacted")
        .collect()
    )
    assert actual == {text: redacted or text for text, redacted in cases.items()}


def test_precision_and_recall_on_held_out_examples(carrier, model):
    held_out_df = (
        generate_synthetic_examples(carrier, 6_000)
        .exceptAll(generate_synthetic_examples(carrier))
        .withColumnRenamed("spans", "truth")
    )
    rows = find_pii(held_out_df, model).collect()
    expected = {(row.text, *span) for row in rows for span in row.truth}
    predicted = {
        (row.text, *span[:3]) for row in rows for span in row.spans if not span.certain
    }
    assert len(predicted & expected) >= 0.97 * len(predicted) and len(
        predicted & expected
    ) >= 0.9 * len(expected)


def test_handles_edge_case_rows(spark, model):
    long_runs = " ".join(
        ("7" * 100_000, "1 " * 50_000, "a" * 100_000, "a." * 50_000, "é x@y.z" * 3_000)
    )
    docs = [(1, None), (2, ""), (None, "a@b.c"), (None, "a@b.c"), (3, long_runs)]
    rows = find_pii(
        with_conflicting_columns(documents(spark, docs), "spans", "proposed"), model
    ).collect()
    assert in_order((row.doc_id, len(row.spans), row.redacted) for row in rows) == [
        *[(None, 1, "[EMAIL]")] * 2,
        (1, 0, None),
        (2, 0, ""),
        (3, 3_000, long_runs.replace("x@y.z", "[EMAIL]")),
    ]
    assert_conflicting_columns_preserved(rows)


def test_personal_data_report_matches_reference_on_sample_tables(spark, sample):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = find_strict_spans(text)
        serialized_spans = ",".join(
            f"{pii_type}:{start}:{end}" for start, end, pii_type in spans
        )
        return (
            doc_id,
            *(
                sum(span[2] == pii_type for span in spans)
                for pii_type in STRICT_PATTERNS
            ),
            sha256(serialized_spans.encode()).hexdigest(),
        )

    docs = zip(
        read_column(sample, "documents", "doc_id"),
        read_column(sample, "documents", "text"),
    )
    assert collect_sorted_rows(
        queries.personal_data(spark, sample).drop("spans")
    ) == in_order(build_expected_row(*doc) for doc in docs)
