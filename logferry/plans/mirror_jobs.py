"""Mirror jobs: streaming and backfill mirrors, and delivery to tables, senders and brokers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logferry.functions.decode import is_long_bytes
from logferry.operators import adapters as A
from logferry.operators.dedup import distinct_records
from logferry.operators.offsets import latest_positions, resume_from
from logferry.plans.batching_jobs import next_fit_sql
from logferry.plans.common import distinct_log, load_settings, log_table
from logferry.schemas import EVENT, RANGE
from logferry.sinks.broker import to_broker_records
from logferry.sinks.deliver import deliver
from logferry.sinks.sender import file_sink
from logferry.sinks.table import TableSink
from logferry.sources.log import read_log
from logferry.sources.tables import read_table, table_path
from logferry.streaming.mirror import MirrorSpec, mirror, mirror_records
from logferry.streaming.progress import ProgressTable
from logferry.workspace import read_written, run_dir

KEYS = ["topic", "partition"]
COORD = ["topic", "partition", "offset"]
MIRROR_GROUP = "mirror-prod"


def stream_log(spark, data_dir, topics, source: str | None = None, files_per_trigger: int | None = None):
    path = source or table_path(data_dir, "log_records")
    return read_log(spark, topics=topics, path=path, streaming=True, max_files_per_trigger=files_per_trigger)


def drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _uncompressed_spec(spark, data_dir, out):
    s = load_settings(spark, data_dir)
    topics = s.uncompressed_enabled()
    spec = MirrorSpec(
        sink=TableSink(f"{out}/sink"), progress_path=f"{out}/progress", limits=s.limits(topics)
    )
    return topics, spec


def run_mirror_stream(spark: SparkSession, data_dir: str, *, out: str | None = None) -> str:
    """Drain the stored log through the streaming mirror of the enabled uncompressed topics."""
    out = out or run_dir(spark, "mirror_stream")
    topics, spec = _uncompressed_spec(spark, data_dir, out)
    drain(mirror(stream_log(spark, data_dir, topics), spec, checkpoint=f"{out}/checkpoint", available_now=True))
    return out


def mirror_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the enabled uncompressed topics forwarded as packed events; the sink."""
    out = run_mirror_stream(spark, data_dir)
    return spark.read.parquet(f"{out}/sink").select(*COORD, "body", "properties", "epoch", "batch_no")


def mirror_stream_gzip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enabled gzip topics forwarded with gzipped bodies, packed by compressed size;
    events too large even compressed go to the reject table."""
    out = run_dir(spark, "mirror_stream_gzip")
    s = load_settings(spark, data_dir)
    topics = s.gzip_enabled()
    spec = MirrorSpec(
        sink=TableSink(f"{out}/sink"), progress_path=f"{out}/progress", reject_path=f"{out}/reject",
        codec="gzip", limits=s.limits(topics), on_oversize="route", carry_raw_bytes=True,
    )
    drain(mirror(stream_log(spark, data_dir, topics), spec, checkpoint=f"{out}/checkpoint", available_now=True))
    return spark.read.parquet(f"{out}/sink").select(*COORD, "body", "properties", "raw_bytes", "epoch", "batch_no")


class PlannedStop(RuntimeError):
    """Stops a mirror on purpose, after a sink write and before its progress is recorded."""


def _limited_mirror(spark, data_dir, out, *, log_path=None, files_per_trigger=1, interval=None, stop_epoch=None) -> None:
    """Mirror the enabled uncompressed topics in micro-batches that Spark limits to a few files of
    the stored log each. With ``stop_epoch`` the mirror is stopped once in that micro-batch, then
    restarted from the same checkpoint."""
    topics, spec = _uncompressed_spec(spark, data_dir, out)

    def stop(epoch: int) -> None:
        if epoch == stop_epoch:
            raise PlannedStop(f"PlannedStop after delivering epoch {epoch}, before recording it")

    def start(hook=None):
        stream = stream_log(spark, data_dir, topics, source=log_path, files_per_trigger=files_per_trigger)
        return mirror(stream, spec, checkpoint=f"{out}/checkpoint", interval=interval, available_now=interval is None, after_sink_write=hook)

    if stop_epoch is not None:
        try:
            drain(start(stop))
        except StreamingQueryException as e:
            if "PlannedStop" not in str(e):
                raise
    if interval is None:
        drain(start())
        return
    query = start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def publish_offset_ranges(spark: SparkSession, data_dir: str, *, log_path: str | None = None) -> DataFrame:
    """The offset ranges published per delivered micro-batch, for group-lag monitors.

    Here and below, ``log_path`` is a folder with the log in several files, oldest first, if that
    is not the stored log of ``data_dir``; a micro-batch takes one file.
    """
    out = run_dir(spark, "publish_offset_ranges")
    _limited_mirror(spark, data_dir, out, log_path=log_path)
    return ProgressTable(f"{out}/progress").read(spark)


def commit_after_delivery(spark: SparkSession, data_dir: str, *, log_path: str | None = None) -> DataFrame:
    """Final recorded progress per partition, recorded only after each micro-batch's delivery."""
    out = run_dir(spark, "commit_after_delivery")
    _limited_mirror(spark, data_dir, out, log_path=log_path)
    return ProgressTable(f"{out}/progress").positions(spark)


def micro_batches(spark: SparkSession, data_dir: str, *, interval: timedelta = timedelta(milliseconds=500), log_path: str | None = None) -> DataFrame:
    """The mirror on a processing-time trigger: one micro-batch per trigger; the ranges each
    micro-batch delivered."""
    out = run_dir(spark, "micro_batches")
    _limited_mirror(spark, data_dir, out, log_path=log_path, interval=interval)
    return ProgressTable(f"{out}/progress").read(spark)


def rate_limited_backfill(spark: SparkSession, data_dir: str, *, log_path: str | None = None) -> DataFrame:
    """A backlog drained one file of the log at a time instead of all at once; per micro-batch, the
    offsets and records it covered. (From a broker, ``max_offsets_per_trigger`` sets the limit.)"""
    out = run_dir(spark, "rate_limited_backfill")
    _limited_mirror(spark, data_dir, out, log_path=log_path)
    # The offsets a trigger read; its published ranges also bridge the gaps between triggers.
    delivered = spark.read.parquet(f"{out}/sink").groupBy("epoch", *KEYS)
    read = delivered.agg((F.max("offset") + 1 - F.min("offset")).alias("offsets"), F.count(F.lit(1)).alias("n_records"))
    return read.groupBy("epoch").agg(
        F.sum("offsets").cast("bigint").alias("offsets"),
        F.sum("n_records").cast("bigint").alias("n_records"),
        F.count(F.lit(1)).alias("n_partitions"),
    )


def mirror_restart_recovery(spark: SparkSession, data_dir: str, *, stop_epoch: int = 0, log_path: str | None = None) -> DataFrame:
    """A mirror stopped between delivering a micro-batch and recording it, then restarted from
    the same checkpoint: deliveries per source record (at least 1; 2 for that micro-batch)."""
    out = run_dir(spark, "mirror_restart_recovery")
    _limited_mirror(spark, data_dir, out, log_path=log_path, stop_epoch=stop_epoch)
    topics = load_settings(spark, data_dir).uncompressed_enabled()
    coords = distinct_log(spark, data_dir, topics, columns=[])
    sink = spark.read.parquet(f"{out}/sink").groupBy(*COORD).agg(F.count(F.lit(1)).alias("deliveries"))
    return coords.join(sink, COORD, "left").select(*COORD, F.coalesce("deliveries", F.lit(0)).cast("bigint").alias("deliveries"))


def mirror_backfill(spark: SparkSession, data_dir: str, *, group_id: str = MIRROR_GROUP, out: str | None = None) -> DataFrame:
    """Mirror the stored log in one batch run from the group's positions; write the events,
    route oversize ones to the reject table, then append one commit per partition taken."""
    out = out or run_dir(spark, "mirror_backfill")
    offsets_table = f"{out}/group_commits"
    commits = read_table(spark, data_dir, "group_commits")
    commits = commits.unionByName(read_written(spark, offsets_table, commits.schema))
    pos = latest_positions(commits, group_id=group_id).select(*KEYS, "committed_offset")
    s = load_settings(spark, data_dir)
    plain = s.uncompressed_enabled()
    gz = s.gzip_enabled()
    taken = []
    if plain or gz:
        spec = MirrorSpec(
            sink=TableSink(f"{out}/sink"), progress_path=f"{out}/progress", reject_path=f"{out}/reject",
            codec="gzip" if gz else None, compressed_topics=tuple(gz), limits=s.limits(plain + gz),
            on_oversize="route",
        )
        waiting = resume_from(log_table(spark, data_dir, plain + gz), pos, default="earliest")
        taken = mirror_records(spec, waiting, epoch=spec.progress.next_epoch(spark))
    rows = [tuple(r[c] for c in RANGE.names) for r in taken]
    ranges = spark.createDataFrame(rows, RANGE).select(F.lit(group_id).alias("group_id"), *RANGE.names)
    ranges.select(
        "group_id", *KEYS, F.col("until_offset").alias("committed_offset"),
        F.current_timestamp().alias("commit_time"), F.lit("mirror backfill").alias("metadata"),
    ).coalesce(1).write.mode("append").parquet(offsets_table)
    return ranges


def _value_events(spark, data_dir, topics):
    return A.to_events(distinct_log(spark, data_dir, list(topics)), A.value_only("fail"))


def deliver_batches(spark: SparkSession, data_dir: str, *, topics=("clickstream", "audit_log"), limit: int = 262144) -> DataFrame:
    """Packed batches delivered partition-parallel to a table, one write per batch in batch order,
    with retries of transient errors; the table read back."""
    out = run_dir(spark, "deliver_batches")
    deliver(_value_events(spark, data_dir, topics), file_sink(spark, f"{out}/sink", f"{out}/receipts"), limit=limit)
    sent = T.StructType([*EVENT.fields[:4], T.StructField("batch_no", T.LongType()), T.StructField("position", T.IntegerType())])
    return read_written(spark, f"{out}/sink", sent).select(*COORD, "batch_no", "position", "body")


def sender_retry_delivery(spark: SparkSession, data_dir: str, *, topics=("clickstream", "audit_log"), limit: int = 262144) -> DataFrame:
    """Batches delivered through a user sender opened on each executor (here one Parquet file
    per batch), with transient errors retried up to 30 times; one receipt per batch."""
    out = run_dir(spark, "sender_retry_delivery")
    return deliver(_value_events(spark, data_dir, topics), file_sink(spark, f"{out}/sent", f"{out}/receipts"), limit=limit)


def deliver_broker_records(spark: SparkSession, data_dir: str, *, topics=("clickstream", "payments.v2"), target: str = "mirror.all") -> DataFrame:
    """Events as broker records for a target topic: body as value, properties as headers."""
    events = A.to_events(distinct_log(spark, data_dir, list(topics)), A.with_headers("fail"))
    return to_broker_records(events, target)


def mirror_json_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enabled uncompressed topics mirrored with key and value in one JSON body; a body above
    the topic's limit fails the job."""
    out = run_dir(spark, "mirror_json_envelope")
    s = load_settings(spark, data_dir)
    topics = s.uncompressed_enabled()
    spec = MirrorSpec(
        sink=TableSink(f"{out}/sink"), progress_path=f"{out}/progress", adapter=A.json_envelope(), limits=s.limits(topics)
    )
    mirror_records(spec, log_table(spark, data_dir, topics), epoch=0)
    return spark.read.parquet(f"{out}/sink").select(*COORD, "body", "properties")


def mirror_long_records(spark: SparkSession, data_dir: str, *, topics=("sensor-readings",)) -> DataFrame:
    """A long-typed topic mirrored as decimal text with the key as a property; records that
    cannot be decoded (wrong length, null value) go to a quarantine table with the reason."""
    out = run_dir(spark, "mirror_long_records")
    log = distinct_records(log_table(spark, data_dir, list(topics)))
    key_ok = F.col("key").isNull() | is_long_bytes("key")
    value_ok = F.col("value").isNotNull() & is_long_bytes("value")
    reason = F.when(~key_ok, "bad_key").when(F.col("value").isNull(), "null_value").otherwise("bad_value")
    log.where(~(key_ok & value_ok)).withColumn("reason", reason).write.mode("append").parquet(f"{out}/quarantine")
    spec = MirrorSpec(
        sink=TableSink(f"{out}/sink"), progress_path=f"{out}/progress", adapter=A.long_records(),
        on_oversize="route", reject_path=f"{out}/reject",
    )
    mirror_records(spec, log.where(key_ok & value_ok), epoch=0)
    return spark.read.parquet(f"{out}/sink").select(*COORD, "body", "properties")


# DuckDB statements of what the jobs above return, over the tables as views of their names.

_SETTINGS = """SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY updated_at DESC) AS rn
              FROM topic_configs) WHERE rn = 1"""

DELIVER_BATCHES_SQL = f"""WITH p AS ({next_fit_sql('''SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
       octet_length(value)::BIGINT AS size_bytes, value AS body
FROM log_records WHERE topic IN ('clickstream', 'audit_log')''', 262144)})
SELECT topic, "partition", "offset", batch_no,
       (row_number() OVER (PARTITION BY topic, "partition", batch_no ORDER BY "offset") - 1)::INTEGER AS position, body
FROM p"""

MIRROR_STREAM_SQL = f"""WITH s AS ({_SETTINGS}),
ev AS (SELECT DISTINCT ON (l.topic, l."partition", l."offset") l.topic, l."partition", l."offset",
              octet_length(l.value)::BIGINT AS size_bytes, l.value AS body, coalesce(s.max_event_bytes, 262144) AS lim
       FROM log_records l JOIN s ON l.topic = s.topic AND s.mirror_enabled AND s.compression IS NULL),
p AS ({next_fit_sql('SELECT * FROM ev', 'lim')})
SELECT topic, "partition", "offset", body, MAP {{}}::MAP(VARCHAR, VARCHAR) AS properties, 0::BIGINT AS epoch, batch_no FROM p"""

MIRROR_BACKFILL_SQL = f"""WITH s AS ({_SETTINGS}),
pos AS (SELECT topic, "partition", committed_offset FROM (
          SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY commit_time DESC, committed_offset DESC) AS rn
          FROM group_commits WHERE group_id = 'mirror-prod') WHERE rn = 1),
l AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records
      WHERE topic IN (SELECT topic FROM s WHERE mirror_enabled AND (compression IS NULL OR lower(compression) = 'gzip'))),
t AS (SELECT l.* FROM l LEFT JOIN pos p USING (topic, "partition") WHERE p.committed_offset IS NULL OR l."offset" >= p.committed_offset)
SELECT 'mirror-prod' AS group_id, topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(*) AS n_records
FROM t GROUP BY ALL"""

MIRROR_LONG_RECORDS_SQL = """WITH l AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM log_records
           WHERE topic = 'sensor-readings' AND (key IS NULL OR octet_length(key) = 8)
             AND value IS NOT NULL AND octet_length(value) = 8),
d AS (SELECT topic, "partition", "offset",
             (((('0x' || hex(key))::UBIGINT::HUGEINT + 9223372036854775808::HUGEINT) % 18446744073709551616::HUGEINT) - 9223372036854775808::HUGEINT)::BIGINT AS k,
             (((('0x' || hex(value))::UBIGINT::HUGEINT + 9223372036854775808::HUGEINT) % 18446744073709551616::HUGEINT) - 9223372036854775808::HUGEINT)::BIGINT AS v
      FROM l)
SELECT topic, "partition", "offset", encode(v::VARCHAR) AS body,
       CASE WHEN k IS NULL THEN MAP {}::MAP(VARCHAR, VARCHAR) ELSE MAP {'key': k::VARCHAR} END AS properties
FROM d"""


def drop_redeliveries_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sink's events read as a stream with redeliveries dropped under a one-hour horizon
    of delivery time; the deduplicated stream is written to a table and read back."""
    from logferry.schemas import HUB_EVENT
    from logferry.sources.log import _stream_location
    from logferry.streaming.receiving import drop_redeliveries_stream as dedup

    out = run_dir(spark, "drop_redeliveries_stream")
    folder, pattern = _stream_location(table_path(data_dir, "hub_events"))
    reader = spark.readStream.schema(HUB_EVENT)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    q = (
        dedup(reader.parquet(folder))
        .writeStream.format("parquet").option("path", f"{out}/kept")
        .option("checkpointLocation", f"{out}/checkpoint").outputMode("append")
        .trigger(availableNow=True).start()
    )
    drain(q)
    return spark.read.schema(HUB_EVENT).parquet(f"{out}/kept")


def throughput_with_watermark(spark: SparkSession, data_dir: str, *, delay: str = "10 minutes") -> DataFrame:
    """Per-minute throughput of the log as a watermarked stream: each window emitted once,
    records later than ``delay`` dropped; the emitted windows are written and read back."""
    from logferry.streaming.receiving import throughput_windows

    out = run_dir(spark, "throughput_with_watermark")
    topics_all = _stream_log_all(spark, data_dir)
    q = (
        throughput_windows(topics_all, delay=delay)
        .writeStream.format("parquet").option("path", f"{out}/windows")
        .option("checkpointLocation", f"{out}/checkpoint").outputMode("append")
        .trigger(availableNow=True).start()
    )
    drain(q)
    return spark.read.parquet(f"{out}/windows")


def _stream_log_all(spark, data_dir):
    return read_log(spark, topic_pattern=".*", path=table_path(data_dir, "log_records"), streaming=True)
