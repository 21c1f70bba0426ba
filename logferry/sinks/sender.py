"""Delivery through a user's sender: one call per batch, from the executors.

The sender is opened lazily on the executor by the task that first has a batch to send,
called once per batch in batch order, and retried with exponential back-off on errors it
declares transient; any other error fails the task (and Spark's task retry re-sends the
task's batches, which is at-least-once). Sends happen inside a Spark action whose output
is a table of receipts, one row per batch.
"""

from __future__ import annotations

import random
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logferry.files import open_path, qualified

DEFAULT_MAX_RETRIES = 30


class TransientSendError(Exception):
    """Raised by a sender for errors worth retrying (throttling, timeouts, busy).

    Any exception with a true ``transient`` attribute counts as transient too, so a sender
    can mark its own error types without depending on this class.
    """

    transient = True


def is_transient(error: BaseException) -> bool:
    return bool(getattr(error, "transient", False))


RECEIPT = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("batch_no", T.LongType()),
    T.StructField("first_offset", T.LongType()),
    T.StructField("last_offset", T.LongType()),
    T.StructField("n_events", T.LongType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("attempts", T.IntegerType()),
])


def send_with_retry(send: Callable[[pa.Table], None], batch: pa.Table, *, max_retries: int, base_delay: float, max_delay: float) -> int:
    """Call ``send(batch)``; retry transient errors up to ``max_retries`` times. Returns attempts."""
    attempt = 0
    while True:
        attempt += 1
        try:
            send(batch)
            return attempt
        except Exception as error:
            if not is_transient(error) or attempt > max_retries:
                raise
            delay = min(max_delay, base_delay * (2 ** (attempt - 1)))
            time.sleep(delay * (0.5 + random.random() / 2))


def whole_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut a task's rows into its send batches: each begins at ``position`` 0."""
    pending = []
    for rb in batches:
        edges = np.flatnonzero(rb.column("position").to_numpy() == 0).tolist()
        before = edges[0] if edges else rb.num_rows
        if before:
            pending.append(rb.slice(0, before))
        for start, stop in zip(edges, [*edges[1:], rb.num_rows]):
            if pending:
                yield pa.Table.from_batches(pending)
            pending = [rb.slice(start, stop - start)]
    if pending:
        yield pa.Table.from_batches(pending)


def _send_partition(open_sender, max_retries, base_delay, max_delay, columns):
    def send(batches):
        sender = None
        try:
            for batch in whole_batches(batches):
                sender = sender or open_sender()
                attempts = send_with_retry(
                    sender.send, batch.select(columns), max_retries=max_retries, base_delay=base_delay, max_delay=max_delay
                )
                first = batch.slice(0, 1).to_pydict()
                offsets = batch.column("offset")
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(first["topic"], pa.string()), pa.array(first["partition"], pa.int32()), pa.array(first["batch_no"], pa.int64()),
                        pa.array([offsets[0].as_py()], pa.int64()), pa.array([offsets[-1].as_py()], pa.int64()), pa.array([len(batch)], pa.int64()),
                        pa.array([pc.sum(batch.column("size_bytes")).as_py()], pa.int64()), pa.array([attempts], pa.int32()),
                    ],
                    names=RECEIPT.names,
                )
        finally:
            if sender is not None and hasattr(sender, "close"):
                sender.close()

    return send


def deliver_with_sender(
    laid_out: DataFrame,
    open_sender: Callable[[], object],
    receipts_path: str,
    *,
    columns: list[str] | None = None,
    max_retries: int = DEFAULT_MAX_RETRIES,
    base_delay: float = 0.05,
    max_delay: float = 5.0,
) -> DataFrame:
    """Send every batch of ``laid_out`` and write one receipt per batch to ``receipts_path``;
    returns the receipts.

    Batches must be whole inside tasks, by offset, with their ``position``: the layout of
    :func:`logferry.operators.batching.send_groups` and ``pack_in_place``.
    """
    cols = columns or [c for c in laid_out.columns]
    receipts = laid_out.mapInArrow(_send_partition(open_sender, max_retries, base_delay, max_delay, cols), RECEIPT)
    receipts.write.mode("append").parquet(receipts_path)
    return laid_out.sparkSession.read.schema(RECEIPT).parquet(receipts_path)


@dataclass(frozen=True)
class SenderSink:
    """A user's sender as a sink: ``open_sender()`` is called on an executor and returns an
    object with ``send(batch: pyarrow.Table)`` (and optionally ``close()``)."""

    open_sender: Callable[[], object]
    receipts_path: str
    max_retries: int = DEFAULT_MAX_RETRIES
    base_delay: float = 0.05
    max_delay: float = 5.0

    def write(self, laid_out: DataFrame, epoch: int | None = None) -> DataFrame:
        """Send all batches; returns when every task has reported success, else fails."""
        df = laid_out if epoch is None else laid_out.withColumn("epoch", F.lit(epoch).cast("bigint"))
        return deliver_with_sender(
            df, self.open_sender, self.receipts_path, max_retries=self.max_retries, base_delay=self.base_delay, max_delay=self.max_delay
        )


class FileBatchSender:
    """A sender that writes each batch as one Parquet file into a shared folder.

    The folder may be any URI pyarrow's file systems understand (a local path, ``file://``,
    ``hdfs://``, ``s3://``). A batch is written under a hidden name and then renamed, so a
    retried task never leaves a partial file.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self._open = None

    def send(self, table: pa.Table) -> None:
        if self._open is None:
            self._open = open_path(self.folder)
            self._open[0].create_dir(self._open[1], recursive=True)
        filesystem, root = self._open
        name = f"batch-{uuid.uuid4().hex}.parquet"
        tmp = f"{root}/.{name}.tmp"
        pq.write_table(table, tmp, filesystem=filesystem)
        filesystem.move(tmp, f"{root}/{name}")

    def close(self) -> None:
        pass


def file_sink(spark, folder: str, receipts_path: str) -> SenderSink:
    """Batches as files below ``folder``, in the file system that Spark uses for that path."""
    target = qualified(spark, folder)
    return SenderSink(lambda: FileBatchSender(target), receipts_path)
