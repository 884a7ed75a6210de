"""Each query that has reference SQL returns the same rows as DuckDB running that SQL.

Run over the sf0.01 tables, and over the ``odd`` tables (nulls, repeated rows and keys)
when that folder sits beside them.
"""

import os

import pytest

from hirescope import entrypoints
from hirescope.oracles import ORACLES

from helpers import as_rows, duckdb_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{request.param} tables are not present")
    return folder


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, tables_dir, name):
    df = getattr(entrypoints, name)(spark, tables_dir)
    got = as_rows(df.collect())
    want = duckdb_rows(ORACLES[name], tables_dir)
    assert len(got) == len(want)
    assert got == want
