"""Side effects the jobs promise: reruns, reject and quarantine tables, commits."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from logferry.plans import  mirror_jobs, monitoring
from logferry.schemas import LOG
from logferry.sources.log import read_log


def _scratch(name):
    return os.path.join(tempfile.mkdtemp(prefix="run-"), name)


def test_backfill_rerun_after_success_takes_nothing(spark, sf001):
    out = _scratch("backfill")
    first = mirror_jobs.mirror_backfill(spark, sf001, out=out).collect()
    assert first
    sink_rows = spark.read.parquet(f"{out}/sink").count()
    reject_rows = spark.read.parquet(f"{out}/reject").count() if os.path.exists(f"{out}/reject") else 0
    assert sink_rows + reject_rows == sum(r.n_records for r in first)
    assert mirror_jobs.mirror_backfill(spark, sf001, out=out).count() == 0
    assert spark.read.parquet(f"{out}/group_commits").count() == len(first)


def test_commit_rows_only_for_changed_positions(spark, sf001):
    table = _scratch("commits")
    merged = monitoring.commit_offsets_upsert(spark, sf001, offsets_table=table).collect()
    written = spark.read.parquet(table).collect()
    assert len(written) == sum(1 for r in merged if r.changed)
    assert {(r.topic, r.partition, r.committed_offset) for r in written} == {
        (r.topic, r.partition, r.committed_offset) for r in merged if r.changed
    }


def test_log_read_as_a_stream_gives_the_same_rows(spark, sf001):
    out = _scratch("scan")
    stream = read_log(spark, topic_pattern=".*", path=f"{sf001}/log_records.parquet", streaming=True)
    q = stream.writeStream.format("parquet").option("path", f"{out}/rows").option(
        "checkpointLocation", f"{out}/ckpt"
    ).trigger(availableNow=True).start()
    q.awaitTermination()
    streamed = spark.read.schema(LOG).parquet(f"{out}/rows")
    batch = monitoring.log_scan(spark, sf001)
    assert streamed.count() == batch.count()
    cols = ["topic", "partition", "offset", F.sha2("value", 256).alias("v")]
    assert sorted(map(tuple, streamed.select(*cols).collect())) == sorted(map(tuple, batch.select(*cols).collect()))


def test_compression_sample_brings_no_topic_into_one_task(spark, sf001):
    from logferry.plans.estimates import approx_compression_ratio

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a table of unknown size
    try:
        plan = approx_compression_ratio(spark, sf001)._jdf.queryExecution().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
