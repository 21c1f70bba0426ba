"""Continuous delivery through a user's sender: retries, failures, restarts, sizes. Records are made up."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from logferry.operators import adapters as A
from logferry.operators.batching import event_size, in_offset_order, next_fit_batches, pack_in_place
from logferry.operators.packing_kernel import sequential_next_fit
from logferry.plans import message_jobs
from logferry.schemas import LOG
from logferry.sinks import FileBatchSender, SenderSink, TransientSendError
from logferry.sources.log import read_log
from logferry.streaming.mirror import MirrorSpec, mirror, mirror_records

NOW = dt.datetime(2026, 3, 3)


class TroubledSender(FileBatchSender):
    """Busy at the first two tries of every batch; refuses batches while a stop file exists."""

    def __init__(self, folder, stop):
        super().__init__(folder)
        self.stop, self.tries = stop, 0

    def send(self, table):
        self.tries += 1
        if os.path.exists(self.stop) and 20 in table.column("offset").to_pylist():
            raise ValueError("the sink refuses this batch")
        if self.tries % 3:
            raise TransientSendError("busy")
        super().send(table)


def write_log(spark, folder, *files):
    """One file per list of (partition, offset, value, headers); later files are later micro-batches."""
    for rows in files:
        records = [(b"k", value, "t", p, o, NOW, 0, headers) for p, o, value, headers in rows]
        spark.createDataFrame(records, LOG).coalesce(1).write.mode("append").parquet(folder)


def spec_for(root, **options):
    folder, stop = f"{root}/sink", f"{root}/stop"
    sink = SenderSink(lambda: TroubledSender(folder, stop), f"{root}/receipts", base_delay=0.0, max_delay=0.0)
    return MirrorSpec(sink=sink, progress_path=f"{root}/progress", reject_path=f"{root}/reject", **options)


def drain(spark, root, spec):
    stream = read_log(spark, topics=["t"], path=f"{root}/log", streaming=True, max_files_per_trigger=1)
    mirror(stream, spec, checkpoint=f"{root}/checkpoint", available_now=True).awaitTermination()


def sent(root):
    files = [f"{root}/sink/{f}" for f in os.listdir(f"{root}/sink") if f.endswith(".parquet")]
    return [pq.ParquetFile(f).read().to_pylist() for f in files]


def test_busy_sink_is_retried_and_a_refusal_stops_until_the_restart(spark, tmp_path):
    root = str(tmp_path)
    write_log(spark, f"{root}/log", [(0, 10, b"a", None), (1, 5, b"b", None)], [(0, 20, b"c", None), (0, 21, b"d", None)], [(0, 30, b"e", None)])
    open(f"{root}/stop", "w").close()
    with pytest.raises(StreamingQueryException, match="refuses"):
        drain(spark, root, spec_for(root))
    progress = spark.read.parquet(f"{root}/progress")
    assert [(r.partition, r.until_offset) for r in progress.orderBy("partition").collect()] == [(0, 11), (1, 6)]
    os.rename(f"{root}/stop", f"{root}/go")
    drain(spark, root, spec_for(root))
    offsets = sorted((b[0]["epoch"], b[0]["partition"], *(e["offset"] for e in b)) for b in sent(root))
    assert offsets == [(0, 0, 10), (0, 1, 5), (1, 0, 20, 21), (2, 0, 30)]
    assert {r.attempts for r in spark.read.parquet(f"{root}/receipts").collect()} == {3}
    ranges = spark.read.parquet(f"{root}/progress").where("partition = 0").orderBy("epoch").collect()
    assert [(r.from_offset, r.until_offset, r.n_records) for r in ranges] == [(10, 11, 1), (11, 22, 2), (22, 31, 1)]


def test_rejects_go_to_their_table_or_stop_the_mirror(spark, tmp_path):
    header = [("h", b"12345")]
    rows = [(0, 1, b"abcd", header), (0, 2, None, None), (0, 3, b"abcde", header), (0, 4, b"ab", None), (0, 5, b"", None)]
    write_log(spark, f"{tmp_path}/log", rows)
    with pytest.raises(StreamingQueryException, match="size limit"):
        drain(spark, tmp_path, spec_for(tmp_path, adapter=A.with_headers("route"), limits=10))
    assert not os.path.exists(f"{tmp_path}/progress")
    spec = spec_for(tmp_path, adapter=A.with_headers("route"), limits=10, on_oversize="route", rejects_close_batches=False)
    drain(spark, tmp_path, spec)
    assert [(r.offset, r.reason) for r in spark.read.parquet(f"{tmp_path}/reject").orderBy("offset").collect()] == [(2, "null_value"), (3, "oversize")]
    batches = sorted([(e["offset"], e["size_bytes"]) for e in b] for b in sent(tmp_path))
    assert batches == [[(1, 10)], [(4, 2), (5, 0)]]
    assert spark.read.parquet(f"{tmp_path}/progress").first().until_offset == 6


def test_a_repeated_epoch_is_recorded_once(spark, tmp_path):
    write_log(spark, f"{tmp_path}/log", [(0, 1, b"a", None), (0, 3, b"b", None)])
    records = spark.read.schema(LOG).parquet(f"{tmp_path}/log")
    for _ in range(2):  # as after a stop between the record of progress and Spark's own commit
        mirror_records(spec_for(tmp_path), records, epoch=0)
    assert spark.read.parquet(f"{tmp_path}/progress").count() == 1
    assert len(sent(tmp_path)) == 2


def test_ordered_input_is_packed_without_a_shuffle(spark):
    events = spark.range(3000).select(
        F.concat(F.lit("t"), F.col("id") % 2).alias("topic"), (F.col("id") % 3).cast("int").alias("partition"), F.col("id").alias("offset"),
        F.expr("cast(repeat('x', cast(id * id % 40 as int)) as binary)").alias("body"), F.create_map().cast("map<string,string>").alias("properties"),
    ).withColumn("size_bytes", event_size()).withColumn("limit_bytes", F.when(F.col("topic") == "t0", 64).otherwise(200).cast("bigint"))
    ordered = in_offset_order(events).cache()
    packed = pack_in_place(ordered)
    assert "Exchange" not in packed._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
    found = {(r.topic, r.partition, r.offset): r.batch_no for r in packed.collect()}
    for topic, limit in (("t0", 64), ("t1", 200)):
        shuffled = next_fit_batches(events.where(F.col("topic") == topic), limit, chunk_offsets=500)
        assert {(r.topic, r.partition, r.offset): r.batch_no for r in shuffled.collect()} == {k: v for k, v in found.items() if k[0] == topic}
    sizes = [(r.offset, r.size_bytes) for r in ordered.where("topic = 't0' and partition = 0").collect()]
    assert sequential_next_fit([s for _, s in sizes], 64) == [found["t0", 0, o] for o, _ in sizes]


def test_accepted_and_rejected_cover_the_enabled_topics(spark, sf001, tmp_path):
    accepted = message_jobs.mirror_message_sink(spark, sf001, out=str(tmp_path)).cache()
    log = spark.read.parquet(f"{sf001}/log_records.parquet").where(F.col("topic").isin("clickstream", "audit_log", "payments.v2", "doc-ingest"))
    rejected = spark.read.parquet(f"{tmp_path}/reject")
    coordinates = ["topic", "partition", "offset"]
    both = accepted.select(coordinates).unionByName(rejected.select(coordinates))
    assert both.count() == both.distinct().count() == log.select(coordinates).distinct().count()
    sizes = accepted.groupBy("topic", "partition", "epoch", "batch_no").agg(F.sum("size_bytes").alias("n")).agg(F.max("n")).first()[0]
    assert sizes <= 262144
