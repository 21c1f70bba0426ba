"""Reading input tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from logferry.workspace import run_dir

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
#: What goes to a Python task at once. Without a limit it is 10,000 rows, however long their texts.
BATCH_BYTES = "4m"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Within it, Python tasks get batches of limited size; a limit that the session has is kept."""
    if spark.conf.get(BATCH_BYTES_KEY, None) is not None:
        yield
        return
    spark.conf.set(BATCH_BYTES_KEY, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(BATCH_BYTES_KEY)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, as a Parquet table in the cluster's shared folder.

    Later reads start from the files, so a lost executor costs only its running tasks.
    """
    path = run_dir(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
