"""A broker topic as the sink: events become broker records (the writer forms its batches)."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BrokerSink:
    """A broker topic as the sink; Spark's writer forms its own send batches."""

    brokers: str
    topic: str
    options: Mapping[str, str] | None = None

    def write(self, events: DataFrame, epoch: int | None = None) -> None:
        write_to_broker(to_broker_records(events, self.topic), self.brokers, self.options)


def to_broker_records(events: DataFrame, target_topic: str) -> DataFrame:
    """Broker records for ``events``: the body as value, no key, each property as a header
    whose value is the UTF-8 bytes of the property value."""
    headers = F.transform(
        F.map_entries("properties"),
        lambda e: F.struct(e["key"].alias("key"), F.encode(e["value"], "UTF-8").alias("value")),
    )
    return events.select(
        F.lit(target_topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.col("body").alias("value"),
        headers.alias("headers"),
    )


def broker_writer_options(brokers: str, options: Mapping[str, str] | None = None) -> dict[str, str]:
    """Options of Spark's ``kafka`` writer: producer keys get the ``kafka.`` prefix and the
    record headers are written."""
    if not brokers:
        raise ValueError("a broker address is required")
    out = {"kafka.bootstrap.servers": brokers, "includeHeaders": "true"}
    for k, v in (options or {}).items():
        if k in ("key.serializer", "value.serializer"):
            raise ValueError(f"{k} cannot be set: the writer sends bytes")
        out[f"kafka.{k}"] = str(v)
    return out


def write_to_broker(records: DataFrame, brokers: str, options: Mapping[str, str] | None = None) -> None:
    """Write broker records with Spark's ``kafka`` writer (needs the connector on the classpath)."""
    records.write.format("kafka").options(**broker_writer_options(brokers, options)).save()
