"""Adapters: one event per record, with the body and properties each adapter promises."""

import json

import pytest

from logferry.operators import adapters as A
from logferry.schemas import LOG


def _log(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = {"key": None, "value": None, "topic": "t", "partition": 0, "offset": i, "timestamp": None, "timestampType": 0, "headers": None}
        base.update(r)
        full.append(tuple(base[f.name] for f in LOG.fields))
    return spark.createDataFrame(full, LOG)


def test_value_only_keeps_bytes_and_drops_key(spark):
    log = _log(spark, [{"key": None, "value": bytes.fromhex("00ff")}, {"key": b"k", "value": b""}])
    rows = A.to_events(log).orderBy("offset").collect()
    assert [r.body for r in rows] == [bytes.fromhex("00ff"), b""]
    assert all(r.properties == {} for r in rows)


def test_null_value_policies(spark):
    log = _log(spark, [{"value": None}, {"value": b"a"}])
    with pytest.raises(Exception):
        A.to_events(log, A.value_only("fail")).collect()
    assert [r.body for r in A.to_events(log, A.value_only("empty")).orderBy("offset").collect()] == [b"", b"a"]
    assert [r.body for r in A.to_events(log, A.value_only("skip")).collect()] == [b"a"]


def test_headers_last_repeat_wins_and_null_values_are_left_out(spark):
    # Made-up headers for the test; "c" carries deliberately invalid UTF-8.
    headers = [("a", b"1"), ("b", None), ("a", b"2"), ("c", b"\xff")]
    log = _log(spark, [{"value": b"v", "headers": headers}, {"value": b"w", "headers": []}, {"value": b"x", "headers": None}])
    rows = A.to_events(log, A.with_headers()).orderBy("offset").collect()
    assert rows[0].properties == {"a": "2", "c": "�"}
    assert rows[1].properties == {} and rows[2].properties == {}


def test_json_envelope_keeps_null_members(spark):
    # Made-up records for the test; one value is deliberately invalid UTF-8.
    log = _log(spark, [{"key": None, "value": b"a"}, {"key": b"k ", "value": b"\xff"}])
    bodies = [json.loads(r.body) for r in A.to_events(log, A.json_envelope()).orderBy("offset").collect()]
    assert bodies == [{"key": None, "value": "a"}, {"key": "k ", "value": "�"}]
    assert list(bodies[0]) == ["key", "value"]


def test_long_records_adapter(spark):
    def be(x):
        return x.to_bytes(8, "big", signed=True)

    log = _log(spark, [{"key": be(7), "value": be(-42)}, {"key": None, "value": be(0)}])
    rows = A.to_events(log, A.long_records()).orderBy("offset").collect()
    assert [r.body for r in rows] == [b"-42", b"0"]
    assert [r.properties for r in rows] == [{"key": "7"}, {}]


def test_null_value_fails_even_when_the_body_is_not_read(spark):
    log = _log(spark, [{"value": None}, {"value": b"a"}])
    with pytest.raises(Exception):
        A.to_events(log, A.value_only("fail")).count()
    with pytest.raises(Exception):
        A.to_events(log, A.with_headers("fail")).select("offset").collect()


def test_long_records_reject_other_lengths_even_when_counted(spark):
    log = _log(spark, [{"key": b"\x01\x02", "value": (1).to_bytes(8, "big")}])
    with pytest.raises(Exception):
        A.to_events(log, A.long_records()).count()
