"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_same_rows

TABLES = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "int64",
        "turn": "int64",
        "role": "string",
        "text": "string",
    },
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}
# Names of the operators' intermediate columns, plus one name that requires quoting.
CONFLICTING_NAMES = (
    "row",
    "node",
    "block",
    "weight",
    "first",
    "key",
    "size",
    "digest",
    "kept",
    "order",
    "c0",
    "a.b c",
)


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Omitted trailing columns are null."""
    return pa.Table.from_pylist(
        [dict(zip(TABLES[name], row)) for row in rows], pa.schema(TABLES[name])
    )


def make_df(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, "documents", rows).select("doc_id", "text")


def write_corpus(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write every input table to `data_dir` as Parquet. Omitted tables are written empty."""
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    conn = duckdb.connect()
    for name in TABLES:
        conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    expected = conn.sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result.dtypes[: len(expected_types)] == list(
        zip(expected.columns, expected_types)
    )
    assert_same_rows(
        map(tuple, result.select(*expected.columns).collect()), expected.fetchall()
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def with_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns whose names collide with intermediate columns and `output_cols`, each set to its own name."""
    return df.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_NAMES, *output_cols)}
    )


def assert_conflicting_columns_preserved(rows: Sequence) -> None:
    for row in rows:
        assert len(set(row.__fields__)) == len(row)
        assert all(row[name] == name for name in CONFLICTING_NAMES)


def generate_text(rng: random.Random, n_words: int) -> str:
    syllables = "ba ce di fo gu ha je ki lo mu na pé ri so tü ve wi za ll ss".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 6))) for _ in range(n_words)
    )


def perturb_text(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply up to `n_edits` random word substitutions, deletions or insertions to `text`."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def generate_edge_case_documents(seed: int = 0) -> list[tuple]:
    """Generate near-duplicates around typical similarity thresholds, shared passages and edge-case rows."""
    rng = random.Random(seed)
    passage = generate_text(rng, 70)
    originals = [generate_text(rng, rng.randint(20, 160)) for _ in range(12)]
    texts = [
        perturb_text(rng, rng.choice(originals), rng.randint(0, 5)) for _ in range(90)
    ]
    texts += [
        f"{generate_text(rng, rng.randint(0, 30))}\n{passage}\t{generate_text(rng, rng.randint(0, 30))}"
        for _ in range(25)
    ]
    texts += [
        None,
        None,
        "",
        " \n\t",
        "One two",
        "one  TWO\n",
        "É one",
        "é one",
        "a\x00b",
        "😀 " * 60,
        "x " * 200,
    ]
    texts += [
        "x x x",
        "x x x x",
        "y" * 100_000,
        generate_text(rng, 4_000),
        originals[0].upper(),
        f"{passage} {passage}",
    ]
    rng.shuffle(texts)
    rows = [(3 * i - 40, text) for i, text in enumerate(texts)]
    null_id_text = generate_text(rng, 60)
    return [
        *rows,
        *rows[:4],
        (rows[5][0], originals[1]),
        (None, originals[2]),
        *[(None, null_id_text)] * 2,
        (None, None),
    ]
