"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, ceil, coalesce, col, lit, transform, xxhash64

from floodgauge.session import configure_session, session_settings
from floodgauge.sources.filesystem import Location
from floodgauge.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_DOC_ID = 2**63 - 1
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_COMPACT_WRITE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def configure_text_session(spark: SparkSession) -> SparkSession:
    """Enable skew join handling and limit Arrow batches to 2 MB unless a limit is already set."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "2m")
    return configure_session(spark)


def stored(df: DataFrame, folder: Location | None = None) -> DataFrame:
    """Materialize ``df`` in the shared folder and clean up its upstream shuffle files."""
    with session_settings(configure_text_session(df.sparkSession), _COMPACT_WRITE_CONF):
        return materialize(df, folder)


def text_or_empty(column: Column | str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    text = col(column) if isinstance(column, str) else column
    return coalesce(text.cast("string"), lit(""))


def document_key_columns() -> dict[str, Column]:
    """Return the two numeric key columns that identify and order documents in the corpus.

    Documents are ordered by ``doc_id``, nulls last, with ties broken by a hash of the text. Rows
    with the same id and text are treated as the same document.
    """
    return {
        "doc": coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID)),
        "variant": xxhash64(text_or_empty()),
    }


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def join_lookup(
    df: DataFrame, keys: Mapping[str, Column], lookup_df: DataFrame
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which has one row per key, adding its non-key columns.

    ``keys`` maps each key column of ``lookup_df`` to an expression over ``df``. Added columns are
    null for unmatched rows and overwrite existing columns of the same name.
    """
    aliases = {name: unique_column_name(df, name) for name in lookup_df.columns}
    join_conditions = [key == col(aliases[name]) for name, key in keys.items()]
    added_columns = {
        name: col(alias) for name, alias in aliases.items() if name not in keys
    }
    joined = df.join(lookup_df.toDF(*aliases.values()), join_conditions, "left")
    return joined.withColumns(added_columns).drop(*aliases.values())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def ceil_div(size: Column | str, chunk_size: int) -> Column:
    """Divide ``size`` by ``chunk_size``, rounding up."""
    size = col(size) if isinstance(size, str) else size
    return ceil(size / chunk_size)
