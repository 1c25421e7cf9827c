"""Helpers for comparing results against DuckDB, ignoring row order."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from metricloom.queries import sql
from metricloom.sources.inputs import SCHEMAS


def run_sql(folder: Path, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def select(folder: Path, statement: str) -> list[dict]:
    """Run a SQL statement that may reference the library's CTEs and return its rows."""
    return run_sql(folder, sql.prepend_ctes(statement)).to_pylist()


def collect_rows(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    result = result.toArrow() if isinstance(result, DataFrame) else result
    return result.to_pylist() if isinstance(result, pa.Table) else result


def assert_same_rows(actual, expected) -> None:
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for found, wanted in zip(actual, expected, strict=False):
        assert _values_match(found, wanted), f"\nfound  {found}\nwanted {wanted}"
    assert len(actual) == len(expected)


def _sort_key(row: dict) -> tuple:
    """Build a sort key that compares floats last, so rounding cannot reorder rows that differ in other columns."""
    values = [
        value.timestamp().hex() if isinstance(value, datetime) else value
        for _, value in sorted(row.items())
    ]
    return [repr(v) for v in values if not isinstance(v, float)], [
        repr(v) for v in values
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    if isinstance(found, dict) and isinstance(wanted, dict):
        return found.keys() == wanted.keys() and all(
            _values_match(found[name], wanted[name]) for name in found
        )
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    return found == wanted
