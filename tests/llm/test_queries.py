import pytest

from ledgerline.llm import queries
from tests.frames import assert_same_rows, duckdb_rows, spark_rows


@pytest.mark.parametrize("query,sql", [
    (queries.exact_copies, queries.COPY_GROUPS_SQL), (queries.benchmark_rankings, queries.RANKED_DOCUMENTS_SQL),
], ids=["exact copies", "benchmark rankings"])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_query_equals_sql(spark, data_root, tables, query, sql):
    tables_dir = f"{data_root}/{tables}"
    assert_same_rows(spark_rows(query(spark, tables_dir)), duckdb_rows(sql, tables_dir, ["documents", "benchmark"]))
