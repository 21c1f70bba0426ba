"""Jobs that say where to go on reading: a new mirror on the log, consumers on the mirrored sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logferry.functions.gzip import gzip_size
from logferry.operators.failover import sink_positions
from logferry.operators.joins import join_small
from logferry.operators.offsets import latest_positions, log_bounds, resume_from, start_map, takeover_starts
from logferry.plans.common import load_settings, log_table
from logferry.plans.mirror_jobs import COORD, KEYS, MIRROR_GROUP
from logferry.plans.payload_jobs import gzip_bound
from logferry.sources.log import read_log
from logferry.sources.tables import read_table
from logferry.streaming.mirror import topic_limit
from logferry.streaming.progress import ProgressTable
from logferry.workspace import cut_lineage


def takeover_start_positions(spark: SparkSession, data_dir: str, *, group_id: str = MIRROR_GROUP, progress_path: str | None = None) -> DataFrame:
    """The offset in every partition of the enabled topics at which a new mirror must start to take
    over from a running group, and why.

    After a restart give the mirror's own ``progress_path``: what it recorded then comes first.
    """
    topics = load_settings(spark, data_dir).topics(lambda r: r.mirror_enabled)
    bounds = log_bounds(log_table(spark, data_dir).where(F.col("topic").isin(topics)))
    positions = latest_positions(read_table(spark, data_dir, "group_commits"), group_id=group_id)
    progress = ProgressTable(progress_path).positions(spark) if progress_path else None
    return takeover_starts(bounds, positions, progress)


def read_from_takeover(spark: SparkSession, starts: DataFrame, brokers: str, **options) -> DataFrame:
    """The broker's log as a stream from the start positions of :func:`takeover_start_positions`."""
    offsets = start_map(starts)
    return read_log(spark, topics=sorted(offsets), brokers=brokers, starts=offsets, streaming=True, **options)


def consumer_failover_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each consumer group of the log must start in every sink partition to miss nothing."""
    return sink_positions(read_table(spark, data_dir, "hub_events"), latest_positions(read_table(spark, data_dir, "group_commits")))


def mirror_blockers(spark: SparkSession, data_dir: str, *, group_id: str = MIRROR_GROUP) -> DataFrame:
    """Per partition the first record that the mirror cannot send from where its group stands, and
    how many records wait before and behind it.

    Only values that could exceed the limit once compressed are compressed at all.
    """
    settings = load_settings(spark, data_dir)
    zipped = settings.gzip_enabled()
    topics = settings.uncompressed_enabled() + zipped
    positions = latest_positions(read_table(spark, data_dir, "group_commits"), group_id=group_id)
    pending = resume_from(log_table(spark, data_dir).where(F.col("topic").isin(topics)), positions)
    sized = pending.withColumns({"value_bytes": F.octet_length("value").cast("bigint"), "limit_bytes": topic_limit(settings.limits(topics))})
    is_zipped = F.col("topic").isin(zipped)
    suspect = sized.where(F.col("value").isNull() | (F.when(is_zipped, gzip_bound(F.col("value_bytes"))).otherwise(F.col("value_bytes")) > F.col("limit_bytes")))
    sent_bytes = F.when(is_zipped, gzip_size("value")).otherwise(F.col("value_bytes"))
    reason = F.when(F.col("value").isNull(), "null_value").when(sent_bytes > F.col("limit_bytes"), "too_large")
    blocking = suspect.select(*COORD, "value_bytes", reason.alias("reason")).where("reason is not null").distinct()
    first = cut_lineage(blocking.groupBy(*KEYS).agg(F.min(F.struct("offset", "reason", "value_bytes")).alias("first"), F.count("*").alias("n_blocking")))
    first = first.select(*KEYS, F.col("first.offset").alias("blocked_offset"), "first.reason", "first.value_bytes", "n_blocking")
    waiting = join_small(pending.select(*COORD).distinct(), first.select(*KEYS, "blocked_offset"), KEYS).groupBy(*KEYS).agg(
        F.count_if(F.col("offset") < F.col("blocked_offset")).alias("n_before"), F.count_if(F.col("offset") > F.col("blocked_offset")).alias("n_behind")
    )
    return first.join(waiting, KEYS)


TAKEOVER_START_POSITIONS_SQL = """WITH s AS (SELECT topic, arg_max(mirror_enabled, updated_at) AS enabled FROM topic_configs GROUP BY topic),
b AS (SELECT topic, "partition", min("offset") AS lo, max("offset") + 1 AS hi FROM log_records JOIN s USING (topic) WHERE enabled GROUP BY ALL),
p AS (SELECT topic, "partition", arg_max(committed_offset, (commit_time, committed_offset)) AS pos
      FROM group_commits WHERE group_id = 'mirror-prod' GROUP BY ALL)
SELECT topic, "partition", CASE WHEN pos BETWEEN lo AND hi THEN pos ELSE lo END AS start_offset,
       CASE WHEN pos BETWEEN lo AND hi THEN 'committed' WHEN pos IS NULL THEN 'no_commit' ELSE 'out_of_range' END AS origin
FROM b LEFT JOIN p USING (topic, "partition")"""

CONSUMER_FAILOVER_POSITIONS_SQL = """WITH p AS (SELECT group_id, topic, "partition", arg_max(committed_offset, (commit_time, committed_offset)) AS pos
      FROM group_commits GROUP BY ALL),
e AS (SELECT g.group_id, h.hub_partition, h.sequence_number, h.topic, h."partition", h."offset", (p.pos IS NULL OR h."offset" >= p.pos) AS unread
      FROM (SELECT DISTINCT group_id, topic FROM group_commits) g
      JOIN hub_events h ON h.topic = g.topic AND h."partition" IS NOT NULL AND h."offset" IS NOT NULL
      LEFT JOIN p ON p.group_id = g.group_id AND p.topic = h.topic AND p."partition" = h."partition"),
s AS (SELECT g.group_id, h.hub_partition, coalesce(u.first, h.next) AS start_sequence
      FROM (SELECT DISTINCT group_id FROM group_commits) g
      CROSS JOIN (SELECT hub_partition, max(sequence_number) + 1 AS next FROM hub_events GROUP BY ALL) h
      LEFT JOIN (SELECT group_id, hub_partition, min(sequence_number) AS first FROM e WHERE unread GROUP BY ALL) u USING (group_id, hub_partition))
SELECT s.group_id, s.hub_partition, s.start_sequence,
       count(DISTINCT (e.topic, e."partition", e."offset")) FILTER (WHERE e.unread) AS n_unread,
       count(*) FILTER (WHERE NOT e.unread AND e.sequence_number >= s.start_sequence) AS n_reread
FROM s LEFT JOIN e USING (group_id, hub_partition) GROUP BY ALL"""
