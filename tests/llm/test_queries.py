"""Check that every query with a reference SQL statement matches that statement's result in DuckDB."""

import pytest

from earlytally.llm import queries
from earlytally.plans.statements import load_statement
from tests.llm.support import assert_matches_sql

QUERIES_WITH_SQL = [
    "jaccard_join",
    "substring_dedup",
    "decontamination",
    "top_k_search",
]


@pytest.mark.parametrize("tables", ["sample", "odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        getattr(queries, name)(spark, data_dir), data_dir, load_statement(name)
    )


@pytest.mark.parametrize("tables", ["odd_corpus", "empty_corpus"])
@pytest.mark.parametrize(
    "name", ["personal_data", "toxicity", "html_extraction", "sentence_pieces"]
)
def test_queries_without_sql_preserve_row_count_on_edge_cases(
    spark, request, name, tables
):
    data_dir = request.getfixturevalue(tables)
    input_df = queries.table(
        spark, data_dir, "pages" if name == "html_extraction" else "documents"
    )
    assert len(getattr(queries, name)(spark, data_dir).collect()) == input_df.count()
