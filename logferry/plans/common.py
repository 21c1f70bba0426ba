"""Helpers shared by the jobs: table loading, topic selection and settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logferry.operators.dedup import distinct_projection, distinct_records
from logferry.operators.settings import settings_in_force
from logferry.sources.log import read_log
from logferry.sources.tables import read_table, table_path

# Topic selections are resolved on the driver from the settings table, which has one row
# per topic; more names than this means the table is not a settings table.
MAX_TOPICS = 100_000


def log_table(spark: SparkSession, data_dir: str, topics=None) -> DataFrame:
    """The stored log (``log_records``), optionally only some topics (pushed into the scan)."""
    if topics is None:
        return read_table(spark, data_dir, "log_records")
    return read_log(spark, topics=topics, path=table_path(data_dir, "log_records"))


def distinct_log(spark: SparkSession, data_dir: str, topics=None, columns=None) -> DataFrame:
    """One row per record of the stored log; with ``columns``, only those columns (plus the
    coordinate), deduplicated after projecting so that nothing else crosses the shuffle."""
    log = log_table(spark, data_dir, topics)
    if columns is not None:
        return distinct_projection(log, *columns)
    return distinct_records(log)


def settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return settings_in_force(read_table(spark, data_dir, "topic_configs"))


class TopicSettings:
    """The settings in force, one row per topic, fetched once per job (a small table)."""

    def __init__(self, rows):
        self.rows = {r.topic: r for r in rows}

    def topics(self, predicate) -> list[str]:
        return sorted(t for t, r in self.rows.items() if predicate(r))

    def limits(self, topics) -> dict[str, int]:
        return {t: int(self.rows[t].limit_bytes) for t in topics}

    def gzip(self) -> list[str]:
        return self.topics(lambda r: r.codec == "gzip")

    def gzip_enabled(self) -> list[str]:
        return self.topics(lambda r: r.codec == "gzip" and r.mirror_enabled)

    def uncompressed_enabled(self) -> list[str]:
        return self.topics(lambda r: r.codec is None and r.mirror_enabled)


def load_settings(spark: SparkSession, data_dir: str) -> TopicSettings:
    """Fetch the settings in force to the driver, refusing a table with too many topics."""
    rows = settings(spark, data_dir).limit(MAX_TOPICS + 1).collect()
    if len(rows) > MAX_TOPICS:
        raise ValueError("too many topics in the settings table")
    return TopicSettings(rows)
