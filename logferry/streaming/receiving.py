"""Receiving-side streams over the sink's events: bounded-state deduplication and
watermarked throughput windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from logferry.operators.dedup import COORD, has_coordinate
from logferry.schemas import HUB_EVENT

_STATE = T.StructType([
    T.StructField("topics", T.ArrayType(T.StringType())),
    T.StructField("partitions", T.ArrayType(T.IntegerType())),
    T.StructField("offsets", T.ArrayType(T.LongType())),
    T.StructField("last_kept_us", T.ArrayType(T.LongType())),
])

#: Hash buckets of coordinates in the stateful step. A bucket's share of one horizon of traffic must
#: fit in memory. The number belongs to a stream's checkpoint: another one would not find its state.
BUCKETS = 512


def _dedup_fn(horizon_us: int):
    """Per hash bucket of coordinates: keep an event unless a kept copy of its coordinate was
    enqueued less than the horizon from it.

    The bucket's state maps each kept coordinate to its last kept delivery time. Each entry
    expires on its own, one horizon behind the newest kept event, so the state is bounded by the
    horizon's traffic. No watermark is used, as it would discard late events unseen.
    """

    def fn(key, batches: Iterator[pd.DataFrame], state: GroupState):
        last: dict = {}
        if state.exists:
            topics, parts, offs, times = state.get
            last = {(t, int(p), int(o)): int(u) for t, p, o, u in zip(topics, parts, offs, times)}
        frames = [b for b in batches if len(b)]
        if frames:
            pdf = pd.concat(frames, ignore_index=True) if len(frames) > 1 else frames[0].reset_index(drop=True)
            order = np.lexsort((
                pdf["sequence_number"].to_numpy(), pdf["hub_partition"].to_numpy(), pdf["_us"].to_numpy(),
                pdf["offset"].to_numpy(), pdf["partition"].to_numpy(), pdf["topic"].to_numpy(dtype=object).astype(str),
            ))
            topics = pdf["topic"].to_numpy(dtype=object)
            parts = pdf["partition"].to_numpy()
            offs = pdf["offset"].to_numpy()
            us = pdf["_us"].to_numpy(dtype=np.int64)
            keep = np.zeros(len(pdf), dtype=bool)
            for i in order:
                k = (topics[i], int(parts[i]), int(offs[i]))
                prev = last.get(k)
                if prev is None or abs(us[i] - prev) >= horizon_us:
                    keep[i] = True
                    last[k] = int(us[i]) if prev is None else max(prev, int(us[i]))
            kept = pdf[keep].drop(columns=["_us", "_bucket"])
            if len(kept):
                yield kept
        newest = max(last.values(), default=0)
        last = {k: u for k, u in last.items() if u + horizon_us > newest}
        if last:
            keys = list(last)
            state.update(([k[0] for k in keys], [k[1] for k in keys], [k[2] for k in keys], [last[k] for k in keys]))

    return fn


def drop_redeliveries_stream(events: DataFrame, horizon_us: int = 3_600_000_000, buckets: int = BUCKETS) -> DataFrame:
    """Streaming removal of redeliveries with state bounded by a horizon of delivery time.

    Events without a source coordinate pass through. Of the copies of a coordinate, one enqueued a
    horizon or more from the last kept one is kept again; the record's own time plays no part. A
    late event is kept if no copy of it is known, however late it is: nothing gets lost, but a copy
    that comes after its coordinate has expired is a repeat.
    """
    foreign = events.where(~has_coordinate(events))
    keyed = (
        events.where(has_coordinate(events))
        .withColumn("_us", F.unix_micros("enqueued_time"))
        .withColumn("_bucket", F.pmod(F.xxhash64(*COORD), F.lit(buckets)))
    )
    kept = keyed.groupBy("_bucket").applyInPandasWithState(_dedup_fn(horizon_us), HUB_EVENT, _STATE, "append", GroupStateTimeout.NoTimeout)
    return kept.unionByName(foreign)


def throughput_windows(log: DataFrame, delay: str | None = None, window: str = "1 minute") -> DataFrame:
    """Records, payload bytes and null values per topic and tumbling window of record time.

    With ``delay`` the stream is watermarked: each window is emitted once, when the
    watermark passes its end, and records later than the delay are dropped. Stored repeats
    of a record (equal in every column, so equal in time) are counted once; with a watermark
    the deduplication state is bounded by the delay, without one it grows with the log.
    """
    src = log.where(F.unix_micros("timestamp") >= 0)
    if delay is not None:
        src = src.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(list(COORD))
    else:
        src = src.dropDuplicates(list(COORD))
    agg = src.groupBy("topic", F.window("timestamp", window).alias("w")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.sum(F.col("value").isNull().cast("bigint")).alias("n_null_values"),
    )
    return agg.select("topic", F.col("w.start").alias("window_start"), "n_records", "value_bytes", "n_null_values")
