"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

What is written here survives the loss of any executor.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from floodgauge.sources.filesystem import Location, OwnedFolder

_SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"


def create_result_dir(spark: SparkSession) -> Location:
    """Create a directory for lazily read results that is removed when the application exits."""
    return OwnedFolder(_get_shared_dir(spark), "floodgauge").remove_at_exit()


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[Location]:
    """Yield a temporary directory that is removed when the ``with`` block exits."""
    scratch_dir = OwnedFolder(_get_shared_dir(spark), "floodgauge")
    try:
        yield scratch_dir
    finally:
        scratch_dir.remove()


def materialize(df: DataFrame, scratch_dir: Location | None = None) -> DataFrame:
    """Write a DataFrame to Parquet, under ``scratch_dir`` if given, and read it back.

    This truncates the lineage and gives Spark the table's actual size. A later join broadcasts it
    only if it is under ``spark.sql.autoBroadcastJoinThreshold``, and shuffles it otherwise.
    """
    spark = df.sparkSession
    table_dir = (
        OwnedFolder(scratch_dir, "table") if scratch_dir else create_result_dir(spark)
    )
    df.write.mode("append").parquet(table_dir.path)
    return spark.read.schema(df.schema).parquet(table_dir.path)


def _get_shared_dir(spark: SparkSession) -> Location:
    sc = spark.sparkContext
    path = spark.conf.get(_SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_SHARED_DIR_CONF_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="floodgauge-"))
        path = sc.getCheckpointDir()
    return Location(spark, path)
