"""Every query with reference SQL equals DuckDB's answer over the same tables."""

import os

import pytest

from fieldpulse import jobs
from fieldpulse.reference_sql import all_reference_sql
from tests.compare import diff_rows, duckdb_rows

SQL = all_reference_sql()
QUERY = {name: (jobs.field_days_product if name == "field_days_backfill" else getattr(jobs, name))
         for name in SQL}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    got = QUERY[name](spark, root).collect()
    _, expected = duckdb_rows(root, SQL[name])
    assert diff_rows(got, expected) == []
