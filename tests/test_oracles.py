"""Every job with expected-result SQL returns exactly what the SQL states, at sf0.01."""

from __future__ import annotations

import pytest

from tests.compare import duck_rows, normalized
from tests.conftest import data_dir
from tests.oracle_cases import CASES


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, name):
    job, sql = CASES[name]
    tables = data_dir("sf0.01")
    df = job(spark, tables)
    cols, expected = duck_rows(tables, sql)
    got = df.select(*cols).collect() if set(cols) <= set(df.columns) else None
    assert got is not None, f"columns differ: {df.columns} vs {cols}"
    assert normalized(got) == normalized(expected)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, name):
    job, sql = CASES[name]
    tables = data_dir("odd")
    cols, expected = duck_rows(tables, sql)
    assert normalized(job(spark, tables).select(*cols).collect()) == normalized(expected)
