"""Column functions: long decoding, UTF-8 repair, gzip and strict JSON."""

import gzip as stdgzip

import pytest
from pyspark.sql import functions as F
from logferry.functions.gzip import UnsupportedCodec, gunzip, gunzip_bytes, gzip_bytes, gzip_compress, normalize_codec
from logferry.functions.json import is_json


def test_gzip_round_trip_and_empty_body():
    for data in [b"", b"x" * 300000, bytes(range(256)) * 10]:
        body = gzip_bytes(data)
        assert body[:3] == bytes.fromhex("1f8b08")
        assert gunzip_bytes(body) == data
        assert stdgzip.decompress(body) == data
    assert len(gzip_bytes(b"")) == 20


def test_gunzip_reads_every_member_and_rejects_bad_input():
    # The bad inputs are made up for the test: not gzip, and a stream cut short.
    assert gunzip_bytes(gzip_bytes(b"ab") + gzip_bytes(b"cd")) == b"abcd"
    for bad in [b"not gzip", gzip_bytes(b"hello world")[:-3], b""]:
        with pytest.raises(Exception):
            gunzip_bytes(bad)


def test_gzip_columns(spark):
    df = spark.createDataFrame([(b"payload",), (b"",), (b"\x00\xff",)], "v binary")
    rows = df.select(gunzip(gzip_compress("v")).alias("g"), F.col("v")).collect()
    assert all(r.g.ok and r.g.value == r.v for r in rows)
    bad = spark.createDataFrame([(b"garbage",)], "v binary").select(gunzip("v").alias("g")).first()
    assert bad.g.ok is False and bad.g.value is None


def test_codec_names():
    assert normalize_codec("GZIP") == "gzip"
    assert normalize_codec(None) is None
    with pytest.raises(UnsupportedCodec):
        normalize_codec("snappy")


@pytest.mark.parametrize(
    "text,ok",
    [
        (b'{"a": 1}', True),
        (b"  [1, 2]\r\n", True),
        (b'"s"', True),
        (b"", False),
        (b"   ", False),
        (b'{"a": 1', False),
        (b"NaN", False),
        (b"{'a': 1}", False),
        (b'{"a": 1} x', False),
        (b"\xef\xbb\xbf{}", False),
        (b'{"a": "\xc3\xa9\xe4\xb8\xad"}', True),
    ],
)
def test_strict_json(text, ok):
    # Inputs are made up for the test, including deliberately broken JSON.
    assert is_json(text) is ok


def test_decompress_events_splits_bad_bodies(spark):
    from logferry.operators.payloads import compress_events, decompress_events

    # Made-up events for the test; the last body is deliberately not gzip.
    ev = spark.createDataFrame(
        [("t", 0, 1, b"abc", {"a": "b"}), ("t", 0, 2, b"", {}), ("t", 0, 3, None, {})],
        "topic string, partition int, offset bigint, body binary, properties map<string,string>",
    ).where("body IS NOT NULL")
    gz = compress_events(ev)
    broken = spark.createDataFrame([("t", 0, 9, b"\x1f\x8b\x08 not really", {})], ev.schema)
    ok, bad = decompress_events(gz.unionByName(broken))
    assert sorted((r.offset, r.value, r.properties) for r in ok.collect()) == [(1, b"abc", {"a": "b"}), (2, b"", {})]
    assert [r.offset for r in bad.collect()] == [9]
