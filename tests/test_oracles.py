"""Every query with reference SQL returns the rows DuckDB computes from that SQL."""

import pytest

from deskmetrics.plans import queries
from deskmetrics.plans.sql import names, reference_sql
from tests.oracle import assert_same_rows, duckdb_frame

LIBRARY_QUERIES = [n for n in names() if hasattr(queries, n)]


@pytest.mark.parametrize("name", LIBRARY_QUERIES)
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, folder):
    tables_dir = f"{data_root}/{folder}"
    actual = getattr(queries, name)(spark, tables_dir).toPandas()
    expected = duckdb_frame(reference_sql(name), tables_dir)
    assert_same_rows(actual, expected)
