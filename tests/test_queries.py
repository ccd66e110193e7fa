"""Tests for every query entry point on sample, edge-case and empty tables.

Queries with reference SQL must match its output exactly. The rest must satisfy the invariants in `tests.promises`.
"""

from __future__ import annotations

import importlib
import importlib.util
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from blotter.queries import catalog
from tests import promises
from tests.comparison import assert_matches_sql
from tests.made_up import make_edge_case_tables, write_tables

QUERIES = catalog()


def get_reference_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def tables(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def source(tables, data_dir, tmp_path_factory) -> str:
    if tables == "sample":
        return str(data_dir / "sf0.01")
    return write_tables(
        tmp_path_factory.mktemp(tables),
        **(make_edge_case_tables(seed=1) if tables == "odd" else {}),
    )


@pytest.fixture(scope="module")
def results(request, spark, tables, source) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.function is test_query
    )
    query_names = [case["name"] for case in cases if case["tables"] == tables]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        name: pool.submit(lambda query: query(spark, source).toArrow(), QUERIES[name])
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query(name, tables, source, results):
    result = results[name].result()
    if sql := get_reference_sql(name):
        assert_matches_sql(result, sql, source)
    elif tables == "empty":
        assert result.num_rows == 0
    else:
        getattr(promises, name)(result, source)
        if tables == "sample" and name in promises.HELD_OUT_QUALITY:
            promises.HELD_OUT_QUALITY[name](result.to_pandas(), source)
