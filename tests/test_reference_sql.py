"""Each query with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from wardcast import queries
from wardcast.plans.reference_sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    cols, expected = duckdb_rows(root, SQL[name])
    result = getattr(queries, name)(spark, root)
    assert_same_rows(result, cols, expected)
