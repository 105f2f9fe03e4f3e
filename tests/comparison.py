"""Helpers for comparing query results regardless of row order."""

from __future__ import annotations

import json
import math
from datetime import datetime, timezone

import duckdb
import pyarrow as pa

from newsbeat.sources.tables import TABLES


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(statement).to_arrow_table()


def collect_records(df) -> list[dict]:
    """Collect a DataFrame's rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def values(df, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as a sorted list of tuples."""
    rows = collect_records(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert equality, ignoring row order, floating-point error and JSON formatting in `value`."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        _normalise_rows(actual), _normalise_rows(expected), strict=True
    ):
        rows_match = all(
            _close(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"\n{actual_row}\n{expected_row}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {format_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _normalise_rows(rows: list[dict]) -> list[tuple]:
    def normalise_value(name: str, value):
        if name == "value" and isinstance(value, str):
            return json.dumps(json.loads(value), sort_keys=True)
        return value.astimezone(timezone.utc) if isinstance(value, datetime) else value

    return sorted(
        (tuple(normalise_value(*item) for item in row.items()) for row in rows),
        key=_sort_key,
    )


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (1, round(value, 8))
    return (0,) if value is None else (1, value)


def _close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
