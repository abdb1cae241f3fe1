"""Helpers for comparing Spark results with each other and with DuckDB results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from wardlens.queries import plain_sql
from wardlens.sources import schemas


def to_row_tuples(table: DataFrame | pa.Table, keep_order: bool = False) -> list[tuple]:
    """Return rows as tuples, sorted unless ``keep_order`` is set. Float columns sort last so rounding error can't reorder rows."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if not keep_order:
        fields = sorted(
            table.schema, key=lambda field: pa.types.is_floating(field.type)
        )
        table = table.sort_by([(field.name, "ascending") for field in fields])
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_in_duckdb(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in schemas.TABLE_SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                conn.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return conn.sql(sql).to_arrow_table()


def assert_tables_equal(
    found: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    keep_order: bool = False,
) -> None:
    """Assert that column names, types and rows are equal, within a tolerance for floating-point values."""
    found, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (found, expected)
    )
    assert list(zip(found.schema.names, found.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert found.num_rows == expected.num_rows
    for found_row, expected_row in zip(
        to_row_tuples(found, keep_order), to_row_tuples(expected, keep_order)
    ):
        assert all(
            map(_values_equal, found_row, expected_row)
        ), f"{found_row} is not {expected_row}"


def assert_matches_sql(
    found: DataFrame | pa.Table, query_name: str, folder: str
) -> None:
    """Assert that the result matches the query's reference SQL, including row order if it ends with ORDER BY."""
    sql = plain_sql.build_statement(query_name)
    has_final_order_by = any(
        line.startswith("ORDER BY") for line in sql.splitlines()[-3:]
    )
    assert_tables_equal(
        found, run_in_duckdb(sql, folder), keep_order=has_final_order_by
    )


def _values_equal(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-12, abs_tol=1e-9)
    return found == expected
