"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from the given rows, coalesced to at most two partitions."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return spark.createDataFrame(table, struct).coalesce(2)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns containing their own names, to test collisions with an operator's columns."""
    return df.select("*", *[lit(name).alias(name) for name in names])


def generate_text(num_words: int, seed: int) -> str:
    """Generate random words; texts with different seeds have no passages in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstu", k=5)) for _ in range(num_words)
    )


def run_duckdb_query(data_dir: str, table_name: str, sql: str) -> pa.Table:
    """Run a DuckDB query against one table in ``data_dir`` and return an Arrow table."""
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
    )
    return pa.table(connection.sql(sql))
