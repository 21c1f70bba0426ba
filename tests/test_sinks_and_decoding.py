"""Broker writer options, format-driven decoding and Python adapters."""

import pytest
from logferry.operators import adapters as A
from logferry.sinks.broker import broker_writer_options, to_broker_records


def test_broker_writer_options():
    opts = broker_writer_options("b:9092", {"acks": "all", "compression.type": "lz4"})
    assert opts == {"kafka.bootstrap.servers": "b:9092", "includeHeaders": "true", "kafka.acks": "all", "kafka.compression.type": "lz4"}
    with pytest.raises(ValueError):
        broker_writer_options("")
    with pytest.raises(ValueError):
        broker_writer_options("b:1", {"value.serializer": "x"})


def test_broker_records_carry_properties_as_headers(spark):
    ev = spark.createDataFrame([("t", 0, 1, b"v", {"a": "é"})], "topic string, partition int, offset bigint, body binary, properties map<string,string>")
    r = to_broker_records(ev, "mirror.all").first()
    assert (r.topic, r.key, r.value) == ("mirror.all", None, b"v")
    assert [(h.key, h.value) for h in r.headers] == [("a", "é".encode())]


def test_python_adapter_maps_one_event_per_record(spark):
    log = spark.createDataFrame([(b"k1", b"abc", "t", 0, 1), (None, b"", "t", 0, 2)], "key binary, value binary, topic string, partition int, offset bigint")

    def upper_with_length(batch):
        bodies = [v.upper() for v in batch["value"]]
        props = [{"length": str(len(v))} for v in batch["value"]]
        return bodies, props

    rows = A.to_events(log, A.python_adapter(upper_with_length)).orderBy("offset").collect()
    assert [(r.body, r.properties) for r in rows] == [(b"ABC", {"length": "3"}), (b"", {"length": "0"})]
