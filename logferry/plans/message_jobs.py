"""Jobs that send to a message sink: the continuous mirror, repairs and first fillings of a sink."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logferry.functions.gzip import gunzip
from logferry.operators import adapters as A
from logferry.operators.dedup import last_states, needing_repair
from logferry.operators.joins import join_small
from logferry.operators.offsets import latest_positions, offset_ranges, resume_from
from logferry.plans.common import load_settings, log_table
from logferry.plans.mirror_jobs import COORD, KEYS, MIRROR_GROUP, drain, stream_log
from logferry.schemas import EVENT
from logferry.sinks.sender import file_sink
from logferry.sources.tables import read_table
from logferry.streaming.mirror import MirrorSpec, mirror, mirror_records
from logferry.streaming.progress import ProgressTable
from logferry.workspace import cut_lineage, read_written, run_dir

SENT = T.StructType([
    *EVENT.fields, T.StructField("size_bytes", T.LongType()), T.StructField("batch_no", T.LongType()), T.StructField("epoch", T.LongType()),
])


def accepted_events(sent: DataFrame, keys: tuple[str, ...] = tuple(COORD)) -> DataFrame:
    """One row per source record (or other ``keys``) from the first send that the sink accepted."""
    columns = [c for c in sent.columns if c not in keys]
    first = sent.groupBy(*keys).agg(F.min_by(F.struct(*columns), F.struct("epoch", "batch_no")).alias("first"))
    return first.select(*keys, *[F.col(f"first.{c}").alias(c) for c in columns])


def message_spec(spark: SparkSession, data_dir: str, out: str, *, sink=None, **options) -> tuple[list[str], MirrorSpec]:
    """The enabled topics and how to send them: gzipped where their setting says so, within their
    limits, null values to the reject table. ``sink`` defaults to one file per batch below ``out``."""
    settings = load_settings(spark, data_dir)
    zipped = settings.gzip_enabled()
    topics = settings.uncompressed_enabled() + zipped
    defaults = {"adapter": A.value_only("route"), "on_oversize": "route"}
    return topics, MirrorSpec(
        sink=sink or file_sink(spark, f"{out}/sink", f"{out}/receipts"), reject_path=f"{out}/reject", codec="gzip" if zipped else None,
        compressed_topics=tuple(zipped), limits=settings.limits(topics), rejects_close_batches=False, **(defaults | options),
    )


def _digests(rows: DataFrame, value) -> DataFrame:
    return rows.select(*COORD, F.sha2(value, 256).alias("digest"))


def mirror_message_sink(spark: SparkSession, data_dir: str, *, sink=None, out: str | None = None) -> DataFrame:
    """The enabled topics mirrored continuously to a sink that takes one batch per call; what it
    accepted.

    Bodies are gzipped where the topic's setting says so, and headers become properties. An
    event weighs its body and its properties. Null values and events above the topic's limit go
    to the reject table. ``sink`` defaults to one file per batch below ``out``.
    """
    out = out or run_dir(spark, "mirror_message_sink")
    topics, spec = message_spec(spark, data_dir, out, sink=sink, progress_path=f"{out}/progress", adapter=A.with_headers("route"))
    if topics:
        drain(mirror(stream_log(spark, data_dir, topics), spec, checkpoint=f"{out}/checkpoint", available_now=True))
    return accepted_events(read_written(spark, f"{out}/sink", SENT))


def sink_repair(spark: SparkSession, data_dir: str, *, group_id: str = MIRROR_GROUP, out: str | None = None) -> DataFrame:
    """Records below the group's positions that the sink lacks or holds only damaged, sent again.

    Log and sink are compared by digests of the values; payloads are read again only for what
    must be sent. Null values and events above the topic's limit go to the reject table. What
    earlier runs sent to ``out`` counts as held. The group's positions stay as they are.
    """
    out = out or run_dir(spark, "sink_repair")
    topics, spec = message_spec(spark, data_dir, out)
    zipped = list(spec.compressed_topics)
    positions = latest_positions(read_table(spark, data_dir, "group_commits"), group_id=group_id)
    log = log_table(spark, data_dir).where(F.col("topic").isin(topics))
    done = join_small(log, positions.select(*KEYS, "committed_offset"), KEYS).where("offset < committed_offset")
    sink = read_table(spark, data_dir, "hub_events").select(*COORD, "body")
    sink = sink.unionByName(read_written(spark, f"{out}/sink", SENT).select(*COORD, "body"))
    delivered = _digests(sink.where(F.col("topic").isin(topics) & ~F.col("topic").isin(zipped)), F.col("body")).unionByName(
        _digests(sink.where(F.col("topic").isin(zipped)), gunzip("body")["value"])
    )
    wanted = cut_lineage(needing_repair(_digests(done, F.col("value")), delivered))
    run = time.time_ns()  # tells this run's events from those of earlier ones
    mirror_records(spec, join_small(log, wanted.select(*COORD), COORD), epoch=run)
    sent = accepted_events(read_written(spark, f"{out}/sink", SENT).where(F.col("epoch") == run))
    return sent.join(wanted, COORD).select(*COORD, "body", "reason")


def mirror_large_events(spark: SparkSession, data_dir: str, *, out: str | None = None) -> DataFrame:
    """The enabled topics mirrored so that no record is too large: what exceeds the topic's limit is
    sent in parts. One row per part that the sink accepted; null values go to the reject table."""
    out = out or run_dir(spark, "mirror_large_events")
    topics, spec = message_spec(spark, data_dir, out, progress_path=f"{out}/progress", on_oversize="split")
    if topics:
        drain(mirror(stream_log(spark, data_dir, topics), spec, checkpoint=f"{out}/checkpoint", available_now=True))
    sent = read_written(spark, f"{out}/sink", SENT)
    parts = sent.withColumns({c: F.col("properties")[c].cast("int") for c in ("part_no", "n_parts")})
    return accepted_events(parts, (*COORD, "part_no")).select(*COORD, "part_no", "n_parts", "body")


def joined_parts(parts: DataFrame) -> DataFrame:
    """The consumer's inverse: whole bodies of the records of which every part has arrived."""
    whole = parts.dropDuplicates([*COORD, "part_no"]).groupBy(*COORD, "n_parts").agg(F.sort_array(F.collect_list(F.struct("part_no", "body"))).alias("p"))
    body = F.aggregate("p", F.lit(b"").cast("binary"), lambda held, part: F.concat(held, part["body"]))
    return whole.where(F.size("p") == F.col("n_parts")).select(*COORD, body.alias("body"))


def replay_from_time(spark: SparkSession, data_dir: str, *, start: str = "2026-03-06 00:00:00+00:00", out: str | None = None) -> DataFrame:
    """Everything since a point in time sent to the sink again, for consumers that lost it.

    Each partition is replayed from its first record at or after ``start``, with all that follow in
    the log, also those with earlier times. No group's position changes.
    """
    out = out or run_dir(spark, "replay_from_time")
    topics, spec = message_spec(spark, data_dir, out, keep=("timestamp",))
    log = log_table(spark, data_dir).where(F.col("topic").isin(topics))
    first = log.where(F.col("timestamp") >= F.lit(start).cast("timestamp")).groupBy(*KEYS).agg(F.min("offset").alias("committed_offset"))
    mirror_records(spec, resume_from(log, first, default="latest"), epoch=0)
    sent = T.StructType([*SENT, T.StructField("timestamp", T.TimestampType())])
    return accepted_events(read_written(spark, f"{out}/sink", sent)).select(*COORD, "timestamp", "body")


def compacted_topic_seed(spark: SparkSession, data_dir: str, *, out: str | None = None) -> DataFrame:
    """The current state of compacted topics sent to the sink: the last value of every live key.

    Events carry their key as a property. After delivery, one past each partition's greatest
    offset is recorded in the progress table below ``out``, from which a mirror goes on.
    """
    out = out or run_dir(spark, "compacted_topic_seed")
    settings = load_settings(spark, data_dir)
    topics = settings.topics(lambda r: r.cleanup_policy == "compact")
    log = log_table(spark, data_dir).where(F.col("topic").isin(topics))
    ranges = offset_ranges(log).collect()  # before the states are read, so that nothing falls in between
    spec = MirrorSpec(sink=file_sink(spark, f"{out}/sink", f"{out}/receipts"), adapter=A.with_key(), limits=settings.limits(topics))
    mirror_records(spec, last_states(log), epoch=0)
    ProgressTable(f"{out}/progress").record(spark, ranges, epoch=0)
    sent = accepted_events(read_written(spark, f"{out}/sink", SENT))
    return sent.select(*COORD, F.unbase64(F.col("properties")["key"]).alias("key"), "body")


COMPACTED_TOPIC_SEED_SQL = """WITH s AS (SELECT topic, arg_max(cleanup_policy, updated_at) AS policy FROM topic_configs GROUP BY topic),
l AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key, value
      FROM log_records JOIN s USING (topic) WHERE policy = 'compact')
SELECT topic, "partition", "offset", key, value AS body
FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS age FROM l)
WHERE value IS NOT NULL AND (age = 1 OR key IS NULL)"""
