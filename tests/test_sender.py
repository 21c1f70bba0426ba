"""Delivery through a user sender: retries of transient errors, receipts per batch."""

import pyarrow as pa
import pytest

from logferry.sinks.sender import TransientSendError, send_with_retry


class Flaky:
    def __init__(self, failures, error=TransientSendError):
        self.failures = failures
        self.error = error
        self.calls = 0
        self.sent = []

    def send(self, table):
        self.calls += 1
        if self.calls <= self.failures:
            raise self.error("busy")
        self.sent.append(table)


def test_two_transient_errors_then_success():
    s = Flaky(2)
    attempts = send_with_retry(s.send, pa.table({"x": [1]}), max_retries=30, base_delay=0.0, max_delay=0.0)
    assert attempts == 3 and len(s.sent) == 1


def test_gives_up_after_max_retries():
    s = Flaky(100)
    with pytest.raises(TransientSendError):
        send_with_retry(s.send, pa.table({"x": [1]}), max_retries=30, base_delay=0.0, max_delay=0.0)
    assert s.calls == 31


def test_other_errors_fail_at_once():
    s = Flaky(1, error=ValueError)
    with pytest.raises(ValueError):
        send_with_retry(s.send, pa.table({"x": [1]}), max_retries=30, base_delay=0.0, max_delay=0.0)
    assert s.calls == 1


class FlakyFileSender:
    """Fails the first two sends of every batch with a transient error, then writes it."""

    def __init__(self, folder):
        from logferry.sinks.sender import FileBatchSender

        self.inner = FileBatchSender(folder)
        self.failures = {}

    def send(self, table):
        key = (table.column("topic")[0].as_py(), table.column("partition")[0].as_py(), table.column("batch_no")[0].as_py())
        self.failures[key] = self.failures.get(key, 0) + 1
        if self.failures[key] <= 2:
            raise TransientSendError("throttled")
        self.inner.send(table)


def test_sender_delivery_retries_on_executors(spark, sf0001):
    import os
    import tempfile

    from pyspark.sql import functions as F

    from logferry.operators import adapters
    from logferry.operators.batching import send_groups
    from logferry.plans.common import distinct_log
    from logferry.sinks.sender import deliver_with_sender

    scratch = tempfile.mkdtemp(prefix="run-")
    ev = adapters.to_events(distinct_log(spark, sf0001, ["clickstream"]), adapters.value_only()).withColumn(
        "size_bytes", F.octet_length("body").cast("bigint")
    )
    laid = send_groups(ev, 2048)
    folder = os.path.join(scratch, "sent")
    receipts = deliver_with_sender(
        laid, lambda: FlakyFileSender(folder), os.path.join(scratch, "receipts"),
        columns=["topic", "partition", "offset", "batch_no", "position", "body", "size_bytes"], base_delay=0.0, max_delay=0.0,
    ).collect()
    assert receipts and all(r.attempts == 3 for r in receipts)
    sent = spark.read.parquet(folder)
    assert sent.count() == ev.count()
    assert len(os.listdir(folder)) == len(receipts) == laid.select("topic", "partition", "batch_no").distinct().count()
