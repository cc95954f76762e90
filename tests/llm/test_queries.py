"""Test full-table queries against reference SQL, where expressible in SQL, and on empty tables."""

import duckdb
import pyarrow.parquet as pq
import pytest

from isotherm.llm import queries
from isotherm.statements import statement
from tests.support import assert_matches

TABLES = ["documents", "embeddings", "labels"]


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (queries.nearest_embeddings, "nearest_embeddings"),
        (queries.document_likelihoods, "unigram_likelihoods"),
        (queries.secret_findings, "generic_secret_counts"),
    ],
)
def test_query_matches_reference_sql(spark, corpus, query, name):
    connection = duckdb.connect()
    for table in TABLES:
        connection.sql(f"CREATE VIEW {table} AS FROM '{corpus}/{table}.parquet'")
    expected = connection.sql(statement(name))
    assert_matches(query(spark, corpus).select(expected.columns), expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_embeddings,
        queries.document_languages,
        queries.token_round_trip,
        queries.near_duplicate_groups,
        queries.quality_verdicts,
        queries.document_likelihoods,
        queries.packed_pieces,
        queries.quality_scores,
        queries.secret_findings,
    ],
)
def test_empty_tables_return_no_rows(spark, corpus, tmp_path, query):
    for table in TABLES:
        empty_table = pq.read_schema(f"{corpus}/{table}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{table}.parquet")
    assert query(spark, str(tmp_path)).collect() == []
