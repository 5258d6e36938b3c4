"""Every query that has SQL stating its answer agrees with it (DuckDB over the same tables).

That SQL lives beside each query as a constant named after the query
in upper case with a ``_SQL`` suffix; the query runs with its defaults.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import casebook.plans
from tests.sql_check import assert_same


def _pairs():
    found = []
    for info in pkgutil.iter_modules(casebook.plans.__path__):
        module = importlib.import_module(f"casebook.plans.{info.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(module, attr[:-4].lower(), None)
                if callable(fn):
                    found.append(pytest.param(fn, getattr(module, attr), id=fn.__name__))
    return found


@pytest.mark.parametrize("query,sql", _pairs())
def test_query_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", _pairs())
def test_query_matches_sql_on_odd_rows(spark, query, sql):
    import os
    from tests.conftest import data_root
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows tables")
    assert_same(query(spark, odd), odd, sql)
