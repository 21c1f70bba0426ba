"""Size-bounded send batches: exact next-fit per log partition, parallel over offset chunks.

Next-fit is sequential inside a log partition (each boundary depends on the one before), and
one partition can hold a large share of a topic. So that no partition is ever packed in one
task, the packer works on offset chunks (``offset div chunk_offsets``):

A. Each chunk is summarised on a narrow ``(offset, size)`` projection: how it would pack
   for every possible entry state (see :mod:`logferry.operators.packing_kernel`).
B. The summaries of a partition are scanned in offset order to find each chunk's exact entry
   state. A partition with more than ``scan_group`` chunks is first composed in groups of
   ``scan_group`` chunks, recursively, so no task ever holds more than ``scan_group`` of them.
C. Every chunk is then packed on its own from its entry state. Its seed row is unioned with
   the events before the one shuffle by chunk, so no join and no broadcast is needed.

The result equals sequential next-fit over the whole partition. Offsets need not start at 0
or be dense. Batch numbers restart at 0 in every ``(topic, partition)``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logferry.operators import packing_kernel as K
from logferry.schemas import DEFAULT_MAX_EVENT_BYTES
from logferry.workspace import cut_lineage

DEFAULT_CHUNK_OFFSETS = 1 << 20
DEFAULT_SCAN_GROUP = 4096

_KEYS = ["topic", "partition"]
_LONGS = T.ArrayType(T.LongType())

_SUMMARY_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("_chunk", T.LongType()),
    T.StructField("total", T.LongType()),
    T.StructField("thr", _LONGS),
    T.StructField("rank", _LONGS),
    T.StructField("used", _LONGS),
    T.StructField("owner", _LONGS),
    T.StructField("head", _LONGS),
    T.StructField("head_offset", _LONGS),
])

_STATE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("_chunk", T.LongType()),
    T.StructField("u_in", T.LongType()),
    T.StructField("nb_in", T.LongType()),
    T.StructField("owner_in", T.LongType()),
])


def event_size(body: str = "body", properties: str | None = "properties", event_overhead: int = 0):
    """Bytes an event weighs against the sink limit: body octets, plus the UTF-8 octets of
    every property key and value, plus a fixed per-event overhead."""
    size = F.octet_length(body).cast("bigint") + F.lit(event_overhead).cast("bigint")
    if properties is not None:
        size = size + F.aggregate(
            F.map_entries(properties),
            F.lit(0).cast("bigint"),
            lambda acc, e: acc + F.octet_length(e["key"]) + F.coalesce(F.octet_length(e["value"]), F.lit(0)),
        )
    return size


def chunk_of(offset_col: str, chunk_offsets: int):
    """``floor(offset / chunk_offsets)`` in exact integer arithmetic."""
    o = F.col(offset_col)
    return ((o - F.pmod(o, F.lit(chunk_offsets))) / F.lit(chunk_offsets)).cast("bigint")


def _summarize_group(limit: int):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("offset", kind="stable")
        sizes = pdf["size"].to_numpy(dtype=np.int64)
        offsets = pdf["offset"].to_numpy(dtype=np.int64)
        chunk = int(pdf["_chunk"].iloc[0])
        total, thr, rk, us, ow, head = K.summarize(sizes, limit, chunk)
        return pd.DataFrame({
            "topic": [pdf["topic"].iloc[0]],
            "partition": [int(pdf["partition"].iloc[0])],
            "_chunk": [chunk],
            "total": [total],
            "thr": [thr],
            "rank": [rk],
            "used": [us],
            "owner": [ow],
            "head": [head],
            "head_offset": [offsets[: len(head)]],
        })

    return fn


def _summaries(pdf: pd.DataFrame):
    """``(chunk, summary)`` for each row of a frame of summaries, in its order."""
    columns = zip(pdf["_chunk"], pdf["total"], pdf["thr"], pdf["rank"], pdf["used"], pdf["owner"])
    for chunk, total, thr, rank, used, owner in columns:
        yield int(chunk), (
            int(total),
            np.asarray(thr, dtype=np.int64),
            np.asarray(rank, dtype=np.int64),
            np.asarray(used, dtype=np.int64),
            np.asarray(owner, dtype=np.int64),
        )


def _scan_group(limit: int, seeded: bool):
    """Walk a group's summaries in chunk order, emitting each chunk's entry state."""

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_chunk", kind="stable")
        if seeded:
            first = pdf.iloc[0]
            state = (int(first["_su"]), int(first["_snb"]), int(first["_sow"]))
        else:
            state = (K.NO_BATCH, 0, -1)
        rows = []
        for chunk, summary in _summaries(pdf):
            rows.append((chunk, *state))
            state = K.evaluate(summary, *state, limit)
        out = pd.DataFrame(rows, columns=["_chunk", "u_in", "nb_in", "owner_in"])
        out.insert(0, "partition", int(pdf["partition"].iloc[0]))
        out.insert(0, "topic", pdf["topic"].iloc[0])
        return out

    return fn


def _compose_group(limit: int):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_chunk", kind="stable")
        acc = None
        for _, summary in _summaries(pdf):
            acc = summary if acc is None else K.compose(acc, summary, limit)
        total, thr, rk, us, ow = acc
        return pd.DataFrame({
            "topic": [pdf["topic"].iloc[0]],
            "partition": [int(pdf["partition"].iloc[0])],
            "_chunk": [int(pdf["_super"].iloc[0])],
            "total": [total],
            "thr": [thr],
            "rank": [rk],
            "used": [us],
            "owner": [ow],
        })

    return fn


_PIECES = ["topic", "partition", "_chunk", "total", "thr", "rank", "used", "owner"]


def _resolve_states(summaries: DataFrame, limit: int, scan_group: int) -> DataFrame:
    """Entry state of every chunk; groups never exceed ``scan_group`` summaries."""
    pieces = summaries.select(*_PIECES)
    widest = pieces.groupBy(*_KEYS).count().agg(F.max("count")).first()[0]
    if widest is None or widest <= scan_group:
        return pieces.groupBy(*_KEYS).applyInPandas(_scan_group(limit, False), _STATE_SCHEMA)
    grouped = pieces.withColumn("_super", F.floor(F.col("_chunk") / F.lit(scan_group)).cast("bigint"))
    composed = grouped.groupBy(*_KEYS, "_super").applyInPandas(
        _compose_group(limit), T.StructType(_SUMMARY_SCHEMA.fields[:8])
    )
    composed = cut_lineage(composed)
    super_states = _resolve_states(composed, limit, scan_group).select(
        *_KEYS,
        F.col("_chunk").alias("_super"),
        F.col("u_in").alias("_su"),
        F.col("nb_in").alias("_snb"),
        F.col("owner_in").alias("_sow"),
    )
    seeded = grouped.join(super_states, [*_KEYS, "_super"])
    return seeded.groupBy(*_KEYS, "_super").applyInPandas(_scan_group(limit, True), _STATE_SCHEMA)


def chunk_states(
    events: DataFrame,
    limit: int,
    *,
    size_col: str = "size_bytes",
    chunk_offsets: int = DEFAULT_CHUNK_OFFSETS,
    scan_group: int = DEFAULT_SCAN_GROUP,
) -> DataFrame:
    """Per chunk: entry state, and the offset where its first new batch opens (``cut``).

    ``cut`` is null when no batch opens inside the chunk (it all joins the open batch).
    """
    narrow = events.select(
        *_KEYS, "offset", F.col(size_col).cast("bigint").alias("size")
    ).withColumn("_chunk", chunk_of("offset", chunk_offsets))
    spread = narrow.groupBy(*_KEYS).agg((F.max("_chunk") - F.min("_chunk")).alias("_w")).agg(F.max("_w")).first()[0]
    if spread is None or spread == 0:
        # No partition reaches past one chunk: every chunk opens its partition's first batch.
        return narrow.groupBy(*_KEYS, "_chunk").agg(F.min("offset").alias("cut")).select(
            *_KEYS, "_chunk",
            F.lit(K.NO_BATCH).cast("bigint").alias("u_in"),
            F.lit(0).cast("bigint").alias("nb_in"),
            F.lit(-1).cast("bigint").alias("owner_in"),
            "cut",
        )
    summaries = narrow.groupBy(*_KEYS, "_chunk").applyInPandas(_summarize_group(limit), _SUMMARY_SCHEMA)
    summaries = cut_lineage(summaries)
    states = _resolve_states(summaries, limit, scan_group)
    heads = summaries.select(*_KEYS, "_chunk", "head", "head_offset")
    first_open = F.filter(
        F.arrays_zip(F.col("head").alias("s"), F.col("head_offset").alias("o")),
        lambda x: x["s"] > F.lit(limit) - F.col("u_in"),
    )
    cut = (
        F.when(F.col("u_in") < 0, F.element_at("head_offset", 1))
        .otherwise(F.get(first_open, 0)["o"])
    )
    return states.join(heads, [*_KEYS, "_chunk"]).select(
        *_KEYS, "_chunk", "u_in", "nb_in", "owner_in", cut.alias("cut")
    )


def _positions(numbers: np.ndarray, carry_batch: int, carry_count: int):
    """0-based place of each event in its batch; batch numbers never decrease in a run."""
    m = len(numbers)
    idx = np.arange(m)
    change = np.ones(m, dtype=bool)
    change[1:] = numbers[1:] != numbers[:-1]
    start = np.maximum.accumulate(np.where(change, idx, 0))
    pos = idx - start
    pos[numbers == carry_batch] += carry_count
    return pos, int(numbers[-1]), int(pos[-1]) + 1


def _pack_stream(limit: int, size_col: str, out_names: list[str], with_position: bool = False):
    """mapInArrow body: rows arrive grouped by segment, seed row first, events by offset."""

    def fn(batches):
        used, nb = K.NO_BATCH, 0
        carry_batch, carry_count = -2, 0
        for rb in batches:
            kind = rb.column("_kind").fill_null(1).to_numpy(zero_copy_only=False)
            seeds = np.nonzero(kind == 0)[0]
            su = rb.column("_u_in").fill_null(0).to_numpy(zero_copy_only=False)
            snb = rb.column("_nb_in").fill_null(0).to_numpy(zero_copy_only=False)
            sizes = rb.column(size_col).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            numbers = np.zeros(rb.num_rows, dtype=np.int64)
            places = np.zeros(rb.num_rows, dtype=np.int32)
            bounds = list(seeds) + [rb.num_rows]
            start = 0
            for b in bounds:
                if b > start:
                    nums, used, nb = K.assign(sizes[start:b], used, nb, limit)
                    numbers[start:b] = nums
                    if with_position:
                        pos, carry_batch, carry_count = _positions(nums, carry_batch, carry_count)
                        places[start:b] = pos
                if b < rb.num_rows:
                    used, nb = int(su[b]), int(snb[b])
                    carry_batch, carry_count = -2, 0
                start = b + 1
            keep = kind == 1
            if not keep.any():
                continue
            mask = pa.array(keep)
            cols = [rb.column(n).filter(mask) for n in out_names]
            extra = [pa.array(numbers[keep], type=pa.int64()), pa.array(sizes[keep] > limit, type=pa.bool_())]
            names = out_names + ["batch_no", "oversize"]
            if with_position:
                extra.append(pa.array(places[keep], type=pa.int32()))
                names.append("position")
            yield pa.RecordBatch.from_arrays(cols + extra, names=names)

    return fn


def _seeded_pack(
    events: DataFrame,
    seeds: DataFrame,
    segment_col: str,
    limit: int,
    size_col: str,
    keep_segment: bool = False,
    with_position: bool = False,
):
    """Pack each segment from its seed: union seeds with events, one shuffle by segment."""
    names = events.columns
    ev = events.select(
        *[F.col(c) for c in names],
        F.lit(1).alias("_kind"),
        F.lit(None).cast("bigint").alias("_u_in"),
        F.lit(None).cast("bigint").alias("_nb_in"),
    )
    seed_rows = seeds.select(
        *[
            F.col(c) if c in ("topic", "partition", segment_col) else F.lit(None).cast(events.schema[c].dataType).alias(c)
            for c in names
        ],
        F.lit(0).alias("_kind"),
        F.col("u_in").alias("_u_in"),
        F.col("nb_in").alias("_nb_in"),
    )
    both = ev.unionByName(seed_rows)
    ordered = both.repartition(*_KEYS, segment_col).sortWithinPartitions(
        *_KEYS, segment_col, "_kind", "offset"
    )
    out_names = [c for c in names if keep_segment or c != segment_col]
    out_schema = T.StructType(
        [events.schema[c] for c in out_names]
        + [T.StructField("batch_no", T.LongType()), T.StructField("oversize", T.BooleanType())]
        + ([T.StructField("position", T.IntegerType())] if with_position else [])
    )
    return ordered.mapInArrow(_pack_stream(limit, size_col, out_names, with_position), out_schema)


def _pack_ordered(batches, size_col: str, limit_col: str):
    """Next-fit over rows that come by log partition and offset, with one limit per partition."""
    last, used, opened, carry = None, K.NO_BATCH, 0, (-2, 0)
    for rb in batches:
        topics, parts = rb.column("topic").dictionary_encode(), rb.column("partition").to_numpy(zero_copy_only=False)
        codes = topics.indices.to_numpy(zero_copy_only=False)
        sizes = rb.column(size_col).to_numpy(zero_copy_only=False).astype(np.int64)
        limits = rb.column(limit_col).to_numpy(zero_copy_only=False)
        numbers, places = np.zeros(rb.num_rows, np.int64), np.zeros(rb.num_rows, np.int32)
        edges = np.flatnonzero((np.diff(codes) != 0) | (np.diff(parts) != 0)) + 1
        for start, stop in zip([0, *edges.tolist()], [*edges.tolist(), rb.num_rows]):
            if start == stop:
                continue
            key = topics.dictionary[codes[start]].as_py(), int(parts[start])
            if key != last:
                last, used, opened, carry = key, K.NO_BATCH, 0, (-2, 0)
            numbers[start:stop], used, opened = K.assign(sizes[start:stop], used, opened, int(limits[start]))
            places[start:stop], *carry = _positions(numbers[start:stop], *carry)
        added = [pa.array(numbers), pa.array(sizes > limits), pa.array(places)]
        yield pa.RecordBatch.from_arrays([*rb.columns, *added], names=[*rb.schema.names, "batch_no", "oversize", "position"])


def pack_in_place(events: DataFrame, *, size_col: str = "size_bytes", limit_col: str = "limit_bytes") -> DataFrame:
    """Next-fit batches of events that already lie in order, without a shuffle.

    Each log partition must be whole inside one task and sorted by offset, as a broker read
    delivers it. Adds ``batch_no``, ``oversize`` and ``position`` (the 0-based place in the
    batch). The limit is a column, equal for all events of a log partition.
    """
    added = [T.StructField("batch_no", T.LongType()), T.StructField("oversize", T.BooleanType()), T.StructField("position", T.IntegerType())]
    return events.mapInArrow(lambda batches: _pack_ordered(batches, size_col, limit_col), T.StructType(events.schema.fields + added))


def in_offset_order(events: DataFrame) -> DataFrame:
    """Bring each log partition into one task, by offset: the layout of a broker read."""
    return events.repartition(*_KEYS).sortWithinPartitions(*_KEYS, "offset")


def next_fit_batches(
    events: DataFrame,
    limit: int = DEFAULT_MAX_EVENT_BYTES,
    *,
    size_col: str = "size_bytes",
    chunk_offsets: int = DEFAULT_CHUNK_OFFSETS,
    scan_group: int = DEFAULT_SCAN_GROUP,
    materialize: bool = False,
) -> DataFrame:
    """Add ``batch_no`` and ``oversize`` (size above ``limit``) to events.

    ``events`` holds one row per ``(topic, partition, offset)`` with a non-null integer
    ``size_col``; other columns are carried along. The limit is inclusive. The input is
    read twice (once for the chunk summaries, once to pack); ``materialize=True`` writes it
    once to the checkpoint folder first, which pays off when it is costly to compute (a
    scan of large values for their sizes, compression) and narrow to store.
    """
    if limit <= 0:
        raise ValueError("limit must be positive")
    if materialize:
        events = cut_lineage(events)
    states = chunk_states(
        events, limit, size_col=size_col, chunk_offsets=chunk_offsets, scan_group=scan_group
    )
    ev = events.withColumn("_chunk", chunk_of("offset", chunk_offsets))
    return _seeded_pack(ev, states, "_chunk", limit, size_col)


def next_fit_within(events: DataFrame, within: str, limit: int = DEFAULT_MAX_EVENT_BYTES, **options) -> DataFrame:
    """Next-fit that starts afresh wherever the column ``within`` changes its value.

    Each log partition's values must form stretches of neighbouring offsets. A stretch of any
    length is packed in parallel like a log partition of its own, and batch numbers start at 0.
    """
    stretch = F.concat(F.col(within).cast("string"), F.lit(" "), F.col("topic"))
    packed = next_fit_batches(events.withColumns({"_topic": F.col("topic"), "topic": stretch}), limit, **options)
    return packed.withColumn("topic", F.col("_topic")).drop("_topic")


def send_groups(
    events: DataFrame,
    limit: int = DEFAULT_MAX_EVENT_BYTES,
    *,
    size_col: str = "size_bytes",
    chunk_offsets: int = DEFAULT_CHUNK_OFFSETS,
    scan_group: int = DEFAULT_SCAN_GROUP,
    broadcast_rows: int = 2_000_000,
) -> DataFrame:
    """Packed events laid out so that every batch is whole inside one task, in send order,
    with ``position``, the event's 0-based place in its batch.

    A batch that starts near the end of one chunk and ends in the next is sent by the task
    of the chunk where it starts: events before a chunk's first new batch are routed to the
    chunk that owns the open batch. The chunk table has one row per ``chunk_offsets``
    offsets; it is broadcast only when it has at most ``broadcast_rows`` rows, otherwise it
    is joined with a shuffle.
    """
    states = cut_lineage(
        chunk_states(events, limit, size_col=size_col, chunk_offsets=chunk_offsets, scan_group=scan_group)
    )
    n_chunks = states.count()
    table = F.broadcast(states) if n_chunks <= broadcast_rows else states
    ev = events.withColumn("_chunk", chunk_of("offset", chunk_offsets)).join(
        table.select(*_KEYS, "_chunk", "owner_in", "cut"), [*_KEYS, "_chunk"]
    )
    ev = ev.withColumn(
        "_group",
        F.when(F.col("cut").isNotNull() & (F.col("offset") >= F.col("cut")), F.col("_chunk"))
        .otherwise(F.col("owner_in")),
    ).drop("_chunk", "owner_in", "cut")
    seeds = states.where(F.col("cut").isNotNull()).select(
        *_KEYS,
        F.col("_chunk").alias("_group"),
        F.lit(K.NO_BATCH).cast("bigint").alias("u_in"),
        "nb_in",
    )
    return _seeded_pack(ev, seeds, "_group", limit, size_col, with_position=True)


def split_oversize(packed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)``: events that fit an empty batch, and those that never can."""
    return packed.where(~F.col("oversize")), packed.where(F.col("oversize"))


def fail_on_oversize(packed: DataFrame) -> DataFrame:
    """Fail the query when any event exceeds the limit (the sink would refuse it).

    The check is a filter condition, so it runs whatever columns are selected later.
    """
    return packed.where(
        F.when(
            F.col("oversize"),
            F.raise_error(F.lit("an event exceeds the sink's size limit")).cast("boolean"),
        ).otherwise(F.lit(True))
    )


def batch_inventory(packed: DataFrame) -> DataFrame:
    """One row per send batch: first and last offset, event count, bytes, oversize."""
    return packed.groupBy("topic", "partition", "batch_no").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("n_events"),
        F.sum("size_bytes").cast("bigint").alias("bytes"),
        F.bool_or("oversize").alias("oversize"),
    )


def restarting_batches(
    events: DataFrame, limit: int = DEFAULT_MAX_EVENT_BYTES, *, restart_every: int = 10000
) -> DataFrame:
    """Next-fit that starts afresh every ``restart_every`` offsets (column ``chunk``).

    For backfills of few, huge partitions: each chunk acts as a batch boundary and packs
    independently, giving up batch continuity across chunks (and the sending order across
    them) for parallelism. No summaries are needed, only one shuffle by chunk.
    """
    ev = events.withColumn("chunk", chunk_of("offset", restart_every))
    seeds = ev.select(*_KEYS, "chunk").distinct().select(
        *_KEYS, "chunk", F.lit(K.NO_BATCH).cast("bigint").alias("u_in"), F.lit(0).cast("bigint").alias("nb_in")
    )
    packed = _seeded_pack(ev, seeds, "chunk", limit, "size_bytes", keep_segment=True)
    return packed
