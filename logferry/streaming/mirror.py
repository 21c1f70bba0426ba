"""The mirror: adapt, optionally compress, pack and deliver every micro-batch, then record
its progress.

Each micro-batch runs in ``foreachBatch``: events go to the sink first, then the offset
ranges the micro-batch covered are appended to a progress table, and only when the function
returns does Spark commit the epoch to the checkpoint. A failure anywhere before that makes
a restart run the same epoch again: delivery is at least once, never less.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logferry.functions.gzip import normalize_codec
from logferry.operators import adapters as A
from logferry.operators.batching import DEFAULT_CHUNK_OFFSETS, event_size, in_offset_order, pack_in_place, send_groups
from logferry.operators.dedup import distinct_records
from logferry.operators.offsets import KEYS
from logferry.operators.payloads import compress_events
from logferry.schemas import DEFAULT_MAX_EVENT_BYTES
from logferry.streaming.progress import ProgressTable

SINK_COLUMNS = ["topic", "partition", "offset", "body", "properties"]


@dataclass
class MirrorSpec:
    """What a mirror does with each micro-batch.

    ``sink`` is a table, sender or broker sink. Without ``progress_path`` no progress is recorded,
    as for repairs. ``codec`` compresses every topic's bodies, or only
    those of ``compressed_topics``. An event weighs its body, its properties and
    ``event_overhead``; ``limits`` gives the most that a topic's events and batches may weigh.
    With ``on_oversize="route"`` larger events go to the reject table, like the null values of
    an adapter with the policy ``"route"``. With ``"split"`` they are sent in parts, which consumers
    join again by the properties ``topic``, ``partition``, ``offset``, ``part_no`` and ``n_parts``; there
    the limits are for bodies alone. ``keep`` names record columns to hand to the sink. A rejected event ends the batch before it, as if the
    sink had refused it, unless ``rejects_close_batches`` is off. ``ordered_input`` says that each
    log partition comes whole, in order and without repeats in one task, as brokers are read;
    then nothing is shuffled.
    """

    sink: object
    progress_path: str | None = None
    reject_path: str | None = None
    adapter: Callable = field(default_factory=lambda: A.value_only("fail"))
    codec: str | None = None
    compressed_topics: tuple[str, ...] | None = None
    limits: Mapping[str, int] | int = DEFAULT_MAX_EVENT_BYTES
    event_overhead: int = 0
    on_oversize: str = "fail"
    rejects_close_batches: bool = True
    carry_raw_bytes: bool = False
    keep: tuple[str, ...] = ()
    ordered_input: bool = False

    def __post_init__(self):
        self.codec = normalize_codec(self.codec)
        self.progress = ProgressTable(self.progress_path) if self.progress_path else None
        if self.on_oversize not in ("fail", "route", "split"):
            raise ValueError("on_oversize must be 'fail', 'route' or 'split'")
        routes = self.on_oversize == "route" or getattr(self.adapter, "on_null", None) == "route"
        if routes and not self.reject_path:
            raise ValueError("routing events needs a reject table")


def topic_limit(limits: Mapping[str, int] | int) -> Column:
    """The limit of each event's topic; topics without one of their own have the default."""
    default = F.lit(limits if isinstance(limits, int) else DEFAULT_MAX_EVENT_BYTES).cast("bigint")
    if isinstance(limits, int) or not limits:
        return default
    by_topic = F.create_map(*map(F.lit, chain.from_iterable(limits.items())))
    return F.coalesce(by_topic[F.col("topic")].cast("bigint"), default)


def in_parts(events: DataFrame) -> DataFrame:
    """Each event as the fewest parts of at most ``limit_bytes``, in byte order; most have one."""
    n_parts = F.greatest(F.lit(1), F.ceil(F.octet_length("body") / F.col("limit_bytes"))).cast("int")
    parts = events.withColumn("n_parts", F.coalesce(n_parts, F.lit(1))).withColumn("part_no", F.explode(F.expr("sequence(0, n_parts - 1)")))
    cut = F.when(F.col("n_parts") == 1, F.col("body")).otherwise(
        F.substring("body", (F.col("part_no") * F.col("limit_bytes") + 1).cast("int"), F.col("limit_bytes").cast("int"))
    )
    names = ("topic", "partition", "offset", "part_no", "n_parts")
    place = F.create_map(*chain.from_iterable((F.lit(c), F.col(c).cast("string")) for c in names))
    own = F.map_filter("properties", lambda key, _: ~key.isin(*names))
    return parts.withColumns({"body": cut, "properties": F.map_concat(own, place)})


def _events(spec: MirrorSpec, records: DataFrame) -> DataFrame:
    """One row per record: its event with size and limit, and the reason why it must not be sent."""
    extra = _carried(spec)
    if spec.carry_raw_bytes:
        records = records.withColumn("raw_bytes", F.octet_length("value").cast("bigint"))
    events = A.to_events(records, spec.adapter, keep=tuple(extra), keep_nulls=True)
    if spec.codec:
        events = compress_events(events, spec.codec, topics=spec.compressed_topics, keep_nulls=True)
    events = events.withColumn("limit_bytes", topic_limit(spec.limits))
    if spec.on_oversize == "split":
        sized = in_parts(events).withColumn("size_bytes", F.octet_length("body").cast("bigint"))
    else:
        sized = events.withColumn("size_bytes", event_size(event_overhead=spec.event_overhead))
    oversize = F.col("size_bytes") > F.col("limit_bytes")
    refused_null = F.col("body").isNull() & F.lit(getattr(spec.adapter, "on_null", None) != "skip")
    return sized.withColumn("reason", F.when(refused_null, "null_value").when(oversize, "oversize"))


def _carried(spec: MirrorSpec) -> list[str]:
    return [*spec.keep, *(["raw_bytes"] if spec.carry_raw_bytes else [])]


#: Places for the parts of one record between its offset and the next, where parts are packed as events.
PART_BITS = 20


def _packed(spec: MirrorSpec, events: DataFrame, widest: int) -> DataFrame:
    """Whole batches inside tasks; only partitions that are too wide for one task are cut."""
    if spec.ordered_input:
        return pack_in_place(events)
    bits = PART_BITS if spec.on_oversize == "split" else 0
    if bits:
        events = events.withColumn("offset", F.shiftleft("offset", bits) + F.col("part_no"))
    if widest <= DEFAULT_CHUNK_OFFSETS:
        packed = pack_in_place(in_offset_order(events))
    else:
        limits = [r.limit_bytes for r in events.select("limit_bytes").distinct().collect()]  # as many as settings
        parts = [send_groups(events.where(F.col("limit_bytes") == n), n, chunk_offsets=DEFAULT_CHUNK_OFFSETS << bits) for n in limits]
        packed = reduce(DataFrame.unionByName, parts)
    return packed.withColumn("offset", F.shiftright("offset", bits)) if bits else packed


def mirror_records(spec: MirrorSpec, records: DataFrame, epoch: int, after_sink_write=None) -> list:
    """Deliver one micro-batch (or one backfill run) of log records, then publish its ranges, which
    are also returned: one row per log partition."""
    spark = records.sparkSession
    events = _events(spec, records if spec.ordered_input else distinct_records(records)).persist()
    try:
        ranges = events.groupBy(*KEYS).agg(
            F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"),
            F.count_if(F.col("part_no") == 0 if spec.on_oversize == "split" else F.lit(True)).alias("n_records"),
            F.count_if(F.col("reason") == "oversize").alias("n_oversize"),
            F.count("reason").alias("n_refused"),
        ).collect()
        if not ranges:
            return []
        if spec.on_oversize == "fail" and any(r.n_oversize for r in ranges):
            raise ValueError("an event exceeds the sink's size limit")
        extra = _carried(spec)
        if any(r.n_refused for r in ranges):
            rejected = events.where("reason is not null").withColumn("epoch", F.lit(epoch).cast("bigint"))
            rejected.select(*SINK_COLUMNS, *extra, "size_bytes", "reason", "epoch").write.mode("append").parquet(spec.reject_path)
        tried = events.where("body is not null" if spec.rejects_close_batches else "body is not null and reason is null")
        packed = _packed(spec, tried.drop("reason"), max(r.until_offset - r.from_offset for r in ranges)).where("not oversize")
        spec.sink.write(packed.select(*SINK_COLUMNS, *extra, "size_bytes", "batch_no", "position"), epoch)
        if after_sink_write is not None:
            after_sink_write(epoch)
        if spec.progress is not None:
            spec.progress.record(spark, ranges, epoch)
        return ranges
    finally:
        events.unpersist()


def mirror(
    log_stream: DataFrame,
    spec: MirrorSpec,
    *,
    checkpoint: str,
    interval: timedelta | None = None,
    available_now: bool = False,
    after_sink_write=None,
) -> StreamingQuery:
    """Start the mirror over a streaming log DataFrame.

    ``interval`` runs one micro-batch per processing-time trigger; ``available_now`` drains
    what is there and stops. Progress lives in ``checkpoint``: a restart resumes after the
    last committed epoch.
    """

    def deliver(records: DataFrame, epoch: int) -> None:
        # The stream's own session. A small micro-batch is cached in as few parts as it needs, not in one
        # for every shuffle partition, which would cost each of its steps hundreds of empty tasks.
        records.sparkSession.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
        mirror_records(spec, records, epoch, after_sink_write)

    writer = log_stream.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval is not None:
        ms = int(interval.total_seconds() * 1000)
        if ms <= 0:
            raise ValueError("the interval must be positive")
        writer = writer.trigger(processingTime=f"{ms} milliseconds")
    else:
        raise ValueError("give an interval or available_now=True")
    return writer.start()


def ranges_from_progress(progress: Mapping) -> list[dict]:
    """Offset ranges of one micro-batch from a streaming query's progress report.

    For the ``kafka`` source, ``progress["sources"][i]`` carries ``startOffset`` and
    ``endOffset`` as ``{topic: {partition: offset}}`` (JSON text or a mapping); each partition
    that advanced gives one half-open range. Record counts are not in the report, so
    ``n_records`` is the offset span, an upper bound when offsets have gaps.
    """
    import json

    def parse(v):
        if v is None:
            return {}
        return json.loads(v) if isinstance(v, str) else v

    out = []
    epoch = progress.get("batchId")
    for source in progress.get("sources", []):
        start, end = parse(source.get("startOffset")), parse(source.get("endOffset"))
        for topic, parts in end.items():
            for part, until in parts.items():
                begin = start.get(topic, {}).get(part)
                if begin is None or until <= begin:
                    continue
                out.append({
                    "epoch": epoch, "topic": topic, "partition": int(part),
                    "from_offset": int(begin), "until_offset": int(until), "n_records": int(until) - int(begin),
                })
    return out
