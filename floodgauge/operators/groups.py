"""Skew-resistant group aggregates and top-N selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit, pmod, xxhash64

_SALT_BUCKETS = 1024


def with_group_totals(df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """Add group-level aggregates to each row, dropping rows with a null key.

    A window over the keys, or an unsalted join, would send a whole group to one task. Instead, the
    join key is salted and each group's aggregates are replicated only to the salts its rows use.
    """
    salted = _with_salt(df)
    totals = salted.groupBy(*keys).agg(
        *aggs, explode(collect_set("_salt")).alias("_salt")
    )
    return salted.join(totals, [*keys, "_salt"]).drop("_salt")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank: str = "rank",
) -> DataFrame:
    """Keep the top ``limit`` rows of each group and number them from 1 in column ``rank``.

    Spark plans this as a window group limit: each task keeps only its local top ``limit`` rows per
    group before the shuffle, so no task receives all rows of a hot key. This only applies up to
    ``windowGroupLimitThreshold``; for larger limits, a salted first pass has the same effect.
    """

    def take_top_rows(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn(rank, row_number).filter(col(rank) <= limit)

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_rows(_with_salt(df), [*keys, "_salt"]).drop("_salt", rank)
    return take_top_rows(df, keys)


def _with_salt(df: DataFrame) -> DataFrame:
    """Add a salt from a hash of the row, so it is deterministic across task retries."""
    return df.withColumn("_salt", pmod(xxhash64(*df.columns), lit(_SALT_BUCKETS)))
