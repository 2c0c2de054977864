"""Tests that the corpus queries match their SQL definitions."""

import duckdb
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tideway.llm import queries
from tideway.llm.definitions import load_sql
from tideway.sources.tables import get_table_path


@pytest.mark.parametrize(
    ("query", "name", "tables"),
    [
        (queries.chat_digests, "chat_digests", "conversations"),
        (queries.common_line_report, "common_line_report", "documents"),
        (queries.similar_vectors, "similar_vectors", "embeddings"),
        (queries.archive_round_trip, "archive_round_trip", "pages"),
        (queries.license_report, "base_license_notices", "documents"),
        (queries.top_collocations, "top_collocations", "documents"),
        (queries.filter_interactions, "filter_interactions", "documents labels"),
    ],
)
def test_query_matches_sql_definition(spark, large_data_dir, query, name, tables):
    with duckdb.connect() as connection:
        for table in tables.split():
            connection.read_parquet(get_table_path(large_data_dir, table)).create_view(
                table
            )
        expected = pa.table(connection.sql(load_sql(name)))
    assert_same_rows(
        query(spark, large_data_dir).select(expected.column_names), expected
    )
