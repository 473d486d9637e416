"""Small projection helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, inline, lit, struct


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that it pushes below the projection,
    so a regex or JSON parse would run several times per row. It does not inline generator output,
    and a single-element ``explode`` stays inside whole-stage code generation.
    """
    return df.withColumn(name, explode(array(value)))


def explode_cases(names: Sequence[str], cases: Iterable[Sequence]) -> Column:
    """Generate one row per case; each case lists columns or literals in ``names`` order."""
    structs = [
        struct(
            *[lit(value).alias(name) for name, value in zip(names, case, strict=True)]
        )
        for case in cases
    ]
    return inline(array(*structs))


def parameter_table(
    spark: SparkSession, names: Sequence[str], cases: Iterable[Sequence]
) -> DataFrame:
    """Build a small DataFrame of literal rows, such as candidate parameters for a backtest."""
    return spark.range(1, numPartitions=1).select(explode_cases(names, cases))
