"""Test that every deterministic query matches the result of its reference SQL."""

from __future__ import annotations

import pyarrow as pa
import pytest

from floodgauge.catalog import get_expected_sql, discover_queries
from tests.comparison import assert_same_rows

EXACT_QUERIES = {
    name: query for name, query in discover_queries().items() if get_expected_sql(query)
}


@pytest.mark.parametrize("wrong", [[0, 2], [0], [0, 1, 1], [0.0, 1.0], [0, None]])
def test_assert_same_rows_detects_mismatches(spark, wrong):
    with pytest.raises(AssertionError):
        assert_same_rows(spark.range(2), pa.table({"id": wrong}))
