"""Check that every query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

import inspect

import pytest

from tests.support import assert_same_rows, run_sql
from tillhouse.queries import (
    audits,
    audits_sql,
    layers,
    layers_sql,
    learning,
    learning_sql,
    marketing,
    marketing_sql,
    pages,
    pages_sql,
    sales,
    sales_sql,
    text,
    text_sql,
)

SQL_MODULES = {
    audits: audits_sql,
    layers: layers_sql,
    learning: learning_sql,
    marketing: marketing_sql,
    pages: pages_sql,
    sales: sales_sql,
    text: text_sql,
}
CASES = [
    pytest.param(query, getattr(sql_module, f"{name.upper()}_SQL"), id=name)
    for module, sql_module in SQL_MODULES.items()
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if hasattr(sql_module, f"{name.upper()}_SQL")
]


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    columns, expected = run_sql(data_dir, sql)
    result_df = query(spark, data_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)
