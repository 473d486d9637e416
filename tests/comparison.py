"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from floodgauge.catalog import inline_shared_views
from floodgauge.schemas import TABLE_SCHEMAS


class SqlTables:
    """DuckDB views over a data directory, with support for the library's shared SQL views."""

    def __init__(self, data_dir: str):
        self._connection = duckdb.connect()
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            self._connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")

    def table(self, sql: str) -> pa.Table:
        """Run a self-contained query and return the result as an Arrow table."""
        return pa.table(self._connection.sql(sql))

    def rows(self, sql: str) -> list[tuple]:
        """Run a query that may reference the shared views and return its rows."""
        return self._connection.sql(inline_shared_views(sql)).fetchall()


def assert_same_rows(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that both inputs have the same columns, types and rows, ignoring row order."""
    left = _normalize_table(actual.toArrow())
    right = _normalize_table(
        expected if isinstance(expected, pa.Table) else expected.toArrow()
    )
    assert left.schema == right.schema
    assert left.num_rows == right.num_rows
    for name in left.column_names:
        if pa.types.is_floating(left[name].type):
            assert left[name].is_null().equals(right[name].is_null()), name
            np.testing.assert_allclose(
                left[name], right[name], rtol=1e-9, atol=1e-12, err_msg=name
            )
        elif not left[name].equals(right[name]):
            pairs = zip(left.to_pylist(), right.to_pylist())
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"column {name} differs: found {actual_row}, wanted {expected_row}"
            )


def _normalize_table(table: pa.Table) -> pa.Table:
    """Drop time zones, make columns nullable, and sort rows by non-float columns first."""
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field[1]))
    return table.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in sort_fields]
    )
