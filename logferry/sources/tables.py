"""Reading the named tables of a data set folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logferry import schemas

KNOWN_SCHEMAS = {
    "log_records": schemas.LOG,
    "hub_events": schemas.HUB_EVENT,
    "group_commits": schemas.GROUP_COMMIT,
    "topic_configs": schemas.TOPIC_CONFIG,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``, enforcing the known schema when there is one.

    The schema is given to the reader rather than inferred, so a file whose columns do not
    match fails at planning time instead of deep inside a job.
    """
    reader = spark.read
    schema = KNOWN_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
