"""Compare every query that has a SQL equivalent against DuckDB, on both typical and edge-case data."""

from importlib import import_module

import pytest

from tests.helpers import assert_matches_sql

QUERY_MODULES = [
    "audio",
    "frames",
    "features",
    "preparation",
    "network",
    "evaluation",
    "streams",
]


def iter_queries_with_sql():
    for module_name in QUERY_MODULES:
        query_module = import_module(f"timbrel.queries.{module_name}")
        sql_module = import_module(f"timbrel.queries.{module_name}_sql")
        for name, query in vars(query_module).items():
            if getattr(query, "__module__", None) == query_module.__name__ and hasattr(
                sql_module, name.upper()
            ):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.mark.parametrize("tables", ["small_data", "odd_data"])
@pytest.mark.parametrize("query, sql", list(iter_queries_with_sql()))
def test_query_matches_sql(spark, request, tables, query, sql):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
