"""One entry point for delivering events to any sink."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logferry.operators.batching import event_size, fail_on_oversize, send_groups, split_oversize
from logferry.schemas import DEFAULT_MAX_EVENT_BYTES
from logferry.sinks.broker import BrokerSink


def deliver(
    events: DataFrame,
    sink,
    *,
    limit: int = DEFAULT_MAX_EVENT_BYTES,
    on_oversize: str = "fail",
    reject_path: str | None = None,
    epoch: int | None = None,
    event_overhead: int = 0,
):
    """Pack ``events`` (``EVENT`` rows, one per coordinate) and deliver them to ``sink``.

    An event weighs its body, its properties and ``event_overhead``. Events are packed next-fit
    per source partition and laid out so that every batch is sent whole by one task, in offset
    order. An event larger than ``limit`` fails the delivery (``on_oversize="fail"``) or goes to
    ``reject_path`` (``"route"``). A broker sink gets the events as records; its writer forms its
    own batches. Returns the receipts of a sender sink, otherwise ``None``.
    """
    if isinstance(sink, BrokerSink):
        return sink.write(events)
    if on_oversize not in ("fail", "route"):
        raise ValueError("on_oversize must be 'fail' or 'route'")
    laid_out = send_groups(events.withColumn("size_bytes", event_size(event_overhead=event_overhead)), limit)
    if on_oversize == "fail":
        accepted = fail_on_oversize(laid_out)
    else:
        if not reject_path:
            raise ValueError("routing oversize events needs a reject table")
        accepted, rejected = split_oversize(laid_out)
        rejected.write.mode("append").parquet(reject_path)
    return sink.write(accepted.drop("oversize"), epoch)
