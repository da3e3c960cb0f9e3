import duckdb
import pytest

from fretscope.llm import queries, queries_sql


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.url_verdicts, queries_sql.URL_VERDICTS),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.embedding_clusters, queries_sql.EMBEDDING_CLUSTERS),
        (queries.infilling_examples, queries_sql.INFILLING_EXAMPLES),
    ],
    ids=[
        "url_verdicts",
        "benchmark_contamination",
        "embedding_clusters",
        "infilling_examples",
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql)
        actual = query(spark, data_dir)
        assert actual.columns == expected.columns
        assert sorted(map(tuple, actual.collect())) == sorted(expected.fetchall())
