"""Helpers for running DuckDB SQL over a folder of tables and comparing the result with a query's output."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa

INPUT_TABLES = (
    "reports",
    "report_analysis",
    "report_changes",
    "analysis_messages",
    "report_export_lines",
    "refresh_runs",
)


def run_sql(sql: str, folder: str | Path, **extra_tables: pa.Table) -> pa.Table:
    """Run `sql` in DuckDB with the tables in `folder` and any `extra_tables` registered by name."""
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        for name in INPUT_TABLES:
            if (file := Path(folder) / f"{name}.parquet").exists():
                connection.execute(f"CREATE VIEW {name} AS FROM '{file}'")
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def run_sql_to_pandas(
    sql: str, folder: str | Path, **extra_tables: pa.Table
) -> pd.DataFrame:
    """Return the result of `run_sql` as a pandas DataFrame."""
    return run_sql(sql, folder, **extra_tables).to_pandas()


def assert_matches_sql(actual: pa.Table, sql: str, folder: str | Path) -> None:
    """Assert that `actual` matches the result of `sql`, using `assert_same_rows`."""
    assert_same_rows(actual, run_sql(sql, folder))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order. Floats are compared with a tolerance, other values exactly."""
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for found, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert found == wanted or all(
            map(_values_match, found.values(), wanted.values())
        ), f"{found} != {wanted}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[dict]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    ).to_pylist()


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
