"""Compare the deduplication queries with reference SQL run in DuckDB on the sample tables."""

import duckdb
import pytest

from shotwise.llm import queries, queries_sql

SQL_BY_QUERY = {
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.exact_copy_groups: queries_sql.EXACT_DUPLICATE_GROUPS,
    queries.repeated_passage_removal: queries_sql.WORDS_OUTSIDE_REPEATS,
    queries.similar_vector_groups: queries_sql.SIMILAR_VECTOR_GROUPS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as conn:
        for table_name in ("documents", "embeddings"):
            conn.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = conn.sql(SQL_BY_QUERY[query])
        actual = query(spark, sample_dir)
        assert actual.columns == expected.columns
        assert sorted(map(tuple, actual.collect())) == sorted(expected.fetchall())
