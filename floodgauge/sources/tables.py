"""Read Parquet input tables from a data directory and overwrite output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from floodgauge.schemas import TABLE_SCHEMAS
from floodgauge.session import configure_session
from floodgauge.sources.filesystem import Location

# Writer options. Small row groups let many tasks read one file and let filters skip most of it.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": "100000"}


def load_table(
    spark: SparkSession, data_dir: str, name: str, missing_ok: bool = False
) -> DataFrame:
    """Read ``data_dir/NAME.parquet`` with its declared schema.

    With ``missing_ok``, return an empty DataFrame instead of raising if the table does not exist.
    """
    location = Location(spark, f"{data_dir}/{name}.parquet")
    if missing_ok:
        return read_or_empty(location, TABLE_SCHEMAS[name])
    return (
        configure_session(spark)
        .read.schema(TABLE_SCHEMAS[name])
        .parquet(location.require(name))
    )


def read_or_empty(location: Location, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist."""
    spark = configure_session(location.spark)
    if not location.exists():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(location.path)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(Location(spark, path).replaceable("parquet"))
    return spark.read.schema(df.schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty, typed DataFrame that the optimizer prunes from unions and joins."""
    fields = StructType.fromDDL(schema).fields
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(*columns).limit(0)
