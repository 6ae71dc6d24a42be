"""Helpers for comparing results as multisets of rows, ignoring row order."""

import json
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

_JSON_COLUMNS = {"attributes", "metadata", "payload"}


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps as timezone-aware datetimes."""
    return df.toArrow().to_pylist()


def by(key_col: str, df: DataFrame) -> dict:
    rows = collect_rows(df)
    rows_by_key = {row[key_col]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key_col} repeats"
    return rows_by_key


def pairs(df: DataFrame, key_col: str, value_col: str) -> dict:
    return {key: row[value_col] for key, row in by(key_col, df).items()}


def run_sql(sql: str, folder: str | Path) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(conn.sql(sql))


def _normalize_value(column: str, value):
    """Normalize a value so JSON compares by content, floats to nine significant digits, and the rest exactly."""
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, list):
        return tuple(value)
    if column in _JSON_COLUMNS and isinstance(value, str):
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    return value


def _to_multiset(rows: Iterable[dict]) -> Counter:
    return Counter(
        tuple((name, _normalize_value(name, row[name])) for name in sorted(row))
        for row in rows
    )


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    actual, expected = _to_multiset(actual), _to_multiset(expected)
    unexpected, missing = (
        sorted(rows, key=repr) for rows in (actual - expected, expected - actual)
    )
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected and {len(missing)} missing of {expected.total()} rows\n"
        f"unexpected: {[dict(row) for row in unexpected[:2]]}\nmissing: {[dict(row) for row in missing[:2]]}"
    )


def assert_matches_sql(df: DataFrame, sql: str, folder: str | Path) -> None:
    expected = run_sql(sql, folder)
    assert df.columns == expected.column_names
    assert_same_rows(collect_rows(df), expected.to_pylist())
