"""The streaming mirror: at-least-once across a stop between delivery and progress."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logferry.plans import mirror_jobs
from logferry.plans.common import load_settings, log_table
from logferry.streaming.mirror import mirror


@pytest.fixture(scope="module")
def sliced(spark, sf0001):
    """The log in files that follow each other by offset, as a stored log grows."""
    folder = os.path.join(tempfile.mkdtemp(prefix="run-"), "log")
    log = log_table(spark, sf0001, load_settings(spark, sf0001).uncompressed_enabled())
    rank = F.percent_rank().over(Window.partitionBy("topic", "partition").orderBy("offset"))
    parts = log.withColumn("part", F.least(F.lit(3), F.floor(rank * 4))).cache()
    for part in range(4):
        parts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_restart_repeats_only_the_interrupted_micro_batch(spark, sf0001, sliced):
    out = mirror_jobs.mirror_restart_recovery(spark, sf0001, stop_epoch=1, log_path=sliced)
    rows = out.collect()
    assert rows and all(r.deliveries >= 1 for r in rows)
    repeated = [r for r in rows if r.deliveries > 1]
    assert repeated and all(r.deliveries == 2 for r in repeated)


def test_progress_ranges_tile_each_partition(spark, sf0001, sliced):
    ranges = mirror_jobs.publish_offset_ranges(spark, sf0001, log_path=sliced)
    per = {}
    for r in ranges.collect():
        per.setdefault((r.topic, r.partition), []).append((r.from_offset, r.until_offset, r.epoch))
    assert len({e for v in per.values() for _, _, e in v}) > 1
    for spans in per.values():
        spans.sort()
        for (a0, a1, _), (b0, b1, _) in zip(spans, spans[1:]):
            assert a1 <= b0


def test_stream_sink_holds_every_coordinate(spark, sf0001):
    scratch = tempfile.mkdtemp(prefix="run-")
    out = mirror_jobs.run_mirror_stream(spark, sf0001, out=os.path.join(scratch, "m"))
    sink = spark.read.parquet(f"{out}/sink")
    progress = spark.read.parquet(f"{out}/progress")
    assert sink.select("topic", "partition", "offset").distinct().count() == progress.agg(F.sum("n_records")).first()[0]


def test_stream_dedup_laws(spark, sf0001):
    kept = mirror_jobs.drop_redeliveries_stream(spark, sf0001).collect()
    hub = spark.read.parquet(f"{sf0001}/hub_events.parquet").collect()

    def coords(r):
        return (r.topic, r.partition, r.offset)

    assert sum(1 for r in kept if None in coords(r)) == sum(1 for r in hub if None in coords(r))
    kept_by = {}
    for r in kept:
        if None not in coords(r):
            kept_by.setdefault(coords(r), []).append(r.enqueued_time)
    assert set(kept_by) == {coords(r) for r in hub if None not in coords(r)}
    for times in kept_by.values():
        times.sort()
        assert all((b - a).total_seconds() > 3600 for a, b in zip(times, times[1:]))


def test_restart_then_dedup_gives_back_the_source_exactly(spark, sf0001, sliced):
    from logferry.operators.dedup import distinct_records

    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "m")
    mirror_jobs._limited_mirror(spark, sf0001, out, log_path=sliced, stop_epoch=1)
    sink = spark.read.parquet(f"{out}/sink")
    assert sink.count() > sink.select("topic", "partition", "offset").distinct().count()
    topics = load_settings(spark, sf0001).uncompressed_enabled()
    cols = ["topic", "partition", "offset"]
    source = distinct_records(log_table(spark, sf0001, topics)).select(*cols, F.sha2("value", 256).alias("d"))
    deduped = sink.dropDuplicates(cols).select(*cols, F.sha2("body", 256).alias("d"))
    assert sorted(map(tuple, deduped.collect())) == sorted(map(tuple, source.collect()))


def test_ranges_from_a_progress_report():
    from logferry.streaming.mirror import ranges_from_progress

    # A made-up progress report in the shape Spark's kafka source writes.
    progress = {
        "batchId": 4,
        "sources": [{
            "startOffset": '{"clickstream": {"0": 100, "1": 50}, "audit_log": {"0": 7}}',
            "endOffset": {"clickstream": {"0": 130, "1": 50}, "audit_log": {"0": 9}, "new": {"0": 3}},
        }],
    }
    got = sorted((r["topic"], r["partition"], r["from_offset"], r["until_offset"]) for r in ranges_from_progress(progress))
    assert got == [("audit_log", 0, 7, 9), ("clickstream", 0, 100, 130)]


def test_watermarked_throughput_emits_each_window_once(spark, sf0001):
    from logferry.plans.monitoring import throughput_by_minute

    streamed = mirror_jobs.throughput_with_watermark(spark, sf0001).collect()
    keys = [(r.topic, r.window_start) for r in streamed]
    assert len(keys) == len(set(keys))
    batch = {(r.topic, r.window_start): r.n_records for r in throughput_by_minute(spark, sf0001).collect()}
    assert all(r.n_records <= batch[(r.topic, r.window_start)] for r in streamed)


def test_processing_time_micro_batches_tile_the_log(spark, sf0001, sliced):
    from logferry.plans.common import distinct_log

    ranges = mirror_jobs.micro_batches(spark, sf0001, log_path=sliced).collect()
    assert len({r.epoch for r in ranges}) > 1
    topics = load_settings(spark, sf0001).uncompressed_enabled()
    assert sum(r.n_records for r in ranges) == distinct_log(spark, sf0001, topics, columns=[]).count()


def test_backfill_takes_one_file_per_micro_batch(spark, sf0001, sliced):
    per_epoch = mirror_jobs.rate_limited_backfill(spark, sf0001, log_path=sliced).collect()
    assert len(per_epoch) == 4
    assert max(r.n_records for r in per_epoch) < 0.5 * sum(r.n_records for r in per_epoch)


def test_stream_dedup_state_carries_across_micro_batches(spark):
    import datetime as dt

    from logferry.schemas import HUB_EVENT
    from logferry.streaming.receiving import drop_redeliveries_stream

    scratch = tempfile.mkdtemp(prefix="run-")
    t0 = dt.datetime(2026, 3, 2, 10, 0)
    minutes = [[0, 30], [90], [100, 200]]
    seq = 0
    for i, batch in enumerate(minutes):
        rows = []
        for m in batch:
            rows.append((0, seq, t0 + dt.timedelta(minutes=m), "t", 0, 5, b"same body", {}))
            seq += 1
        rows.append((1, seq, t0 + dt.timedelta(minutes=batch[0]), "t", 0, 100 + i, b"other", {}))
        seq += 1
        rows.append((1, seq, t0, None, None, None, b"foreign", {}))
        seq += 1
        spark.createDataFrame(rows, HUB_EVENT).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    src = spark.readStream.schema(HUB_EVENT).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
    q = drop_redeliveries_stream(src, buckets=4).writeStream.format("parquet").option("path", f"{scratch}/out").option(
        "checkpointLocation", f"{scratch}/ckpt"
    ).trigger(availableNow=True).start()
    q.awaitTermination()
    out = spark.read.parquet(f"{scratch}/out").collect()
    kept_minutes = sorted(int((r.enqueued_time - t0).total_seconds() // 60) for r in out if r.offset == 5)
    assert kept_minutes == [0, 90, 200]
    assert sum(1 for r in out if r.topic is None) == 3
    assert sorted(r.offset for r in out if r.offset and r.offset >= 100) == [100, 101, 102]


def test_late_copies_survive_and_a_restart_finds_its_state(spark):
    import datetime as dt

    from logferry.schemas import HUB_EVENT
    from logferry.streaming.receiving import drop_redeliveries_stream

    scratch = tempfile.mkdtemp(prefix="run-")
    t0 = dt.datetime(2026, 3, 2, 10, 0)
    # (offset, minute of delivery) per micro-batch; offsets 7, 8 and 9 arrive hours late, once each.
    batches = [[(1, 0)], [(2, 600)], [(7, 5), (2, 610)], [(3, 900), (8, 10)], [(3, 905), (9, 20)]]
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for number, batch in enumerate(batches):
            rows = [(0, number * 10 + i, t0 + dt.timedelta(minutes=m), "t", 0, o, b"made up", {}) for i, (o, m) in enumerate(batch)]
            spark.createDataFrame(rows, HUB_EVENT).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
            spark.conf.set("spark.sql.shuffle.partitions", str(3 + number))
            source = spark.readStream.schema(HUB_EVENT).parquet(f"{scratch}/in")
            drop_redeliveries_stream(source, buckets=8).writeStream.format("parquet").option("path", f"{scratch}/out").option(
                "checkpointLocation", f"{scratch}/ckpt"
            ).trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert sorted(r.offset for r in spark.read.parquet(f"{scratch}/out").collect()) == [1, 2, 3, 7, 8, 9]
