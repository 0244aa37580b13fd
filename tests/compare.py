"""Helpers for comparing Spark results with DuckDB results and with each other."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.rollups import ROLLUPS, union_rollups
from orderlake.operators.versions import active_orders
from orderlake.plans.warehouse import read_stored_rollups
from orderlake.schemas import ORDER_LOG, TableSpec
from orderlake.sources.store import Store


def _normalize_timestamps(row: dict) -> dict:
    return {
        k: v.astimezone(UTC) if isinstance(v, datetime) else v for k, v in row.items()
    }


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a small DataFrame as dictionaries, with timestamps in UTC."""
    return [_normalize_timestamps(row) for row in df.toArrow().to_pylist()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, optionally selecting only ``columns``."""
    rows = collect_dicts(df.select(*columns) if columns else df)
    return sorted(
        (tuple(row.values()) for row in rows), key=lambda r: [(v is None, v) for v in r]
    )


def stored(
    spark: SparkSession, store_dir: str, spec: TableSpec, *columns: str
) -> list[tuple]:
    """Read a table from a store as sorted tuples, optionally selecting only ``columns``."""
    return collect_sorted_tuples(Store(spark, store_dir).read(spec), *columns)


def assert_rollups_match_log(spark: SparkSession, store_dir: str) -> None:
    """Assert that the four stored rollups match a full rebuild from the order log."""
    store = Store(spark, store_dir)
    active = active_orders(store.read(ORDER_LOG))
    rebuilt = {rollup: rollup.build(active) for rollup in ROLLUPS}
    assert collect_sorted_tuples(
        union_rollups(read_stored_rollups(store))
    ) == collect_sorted_tuples(union_rollups(rebuilt))


def run_sql(data_dir: Path | str, sql: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in a directory and return its rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            files = (
                table_path if table_path.is_file() else table_path / "**" / "*.parquet"
            )
            connection.read_parquet(str(files)).create_view(table_path.stem)
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [
            _normalize_timestamps(dict(zip(column_names, row)))
            for row in result.fetchall()
        ]


def _row_sort_key(row: dict, approx_column: str | None) -> list:
    return [
        (v is None, v)
        for k, v in row.items()
        if not isinstance(v, float) and k != approx_column
    ]


def assert_rows_equal(
    actual: list[dict],
    expected: list[dict],
    *,
    ordered: bool = False,
    estimate: str | None = None
) -> None:
    """Assert that rows are equal, allowing for floating-point rounding.

    The ``estimate`` column may differ by up to 5% or 2, whichever is larger.
    """
    assert len(actual) == len(expected)
    if not ordered:
        actual, expected = (
            sorted(rows, key=lambda row: _row_sort_key(row, estimate))
            for rows in (actual, expected)
        )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        for name, value in expected_row.items():
            if name == estimate:
                assert abs(actual_row[name] - value) <= max(2, 0.05 * value), (
                    name,
                    actual_row,
                    expected_row,
                )
            elif isinstance(value, float):
                assert math.isclose(actual_row[name], value, rel_tol=1e-12), (
                    name,
                    actual_row,
                    expected_row,
                )
            else:
                assert actual_row[name] == value, (name, actual_row, expected_row)
