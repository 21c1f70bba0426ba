"""Large events in parts, replays from a time, blocked partitions and deep JSON. Records are made up."""

import datetime as dt
import gzip
import json

import pytest

from logferry import schemas
from logferry.functions.json import is_deep_json, is_json
from logferry.plans import message_jobs, position_jobs
from logferry.sinks import file_sink
from logferry.streaming.mirror import MirrorSpec, mirror_records

NOW = dt.datetime(2026, 3, 6)
HOUR = dt.timedelta(hours=1)


def write(spark, data, log, commits, limits):
    spark.createDataFrame([(b"k", v, t, 0, o, at, 0, None) for t, o, v, at in log], schemas.LOG).write.parquet(f"{data}/log_records.parquet")
    rows = [("mirror-prod", t, 0, o, NOW, None) for t, o in commits]
    spark.createDataFrame(rows, schemas.GROUP_COMMIT).write.parquet(f"{data}/group_commits.parquet")
    rows = [(t, "bytes", "bytes", codec, True, limit, "delete", -1, NOW, None) for t, codec, limit in limits]
    spark.createDataFrame(rows, schemas.TOPIC_CONFIG).write.parquet(f"{data}/topic_configs.parquet")


def test_parts_join_to_the_payload_in_order(spark, tmp_path):
    data = str(tmp_path / "data")
    values = {1: b"", 2: b"abc", 3: b"abcdefghij", 4: bytes(range(256)) * 3, 9: b"abcde"}
    log = [(t, o, v, NOW) for t in ("plain", "zipped") for o, v in values.items()]
    write(spark, data, [*log, ("plain", 5, None, NOW)], [], [("plain", None, 5), ("zipped", "gzip", 50)])
    parts = message_jobs.mirror_large_events(spark, data, out=str(tmp_path / "out")).cache()
    assert {(r.offset, r.part_no): r.n_parts for r in parts.where("topic = 'plain' and offset < 4").collect()} == {(1, 0): 1, (2, 0): 1, (3, 0): 2, (3, 1): 2}
    whole = {(r.topic, r.offset): bytes(r.body) for r in message_jobs.joined_parts(parts).collect()}
    assert {o: whole["plain", o] for o in values} == values
    assert {o: gzip.decompress(whole["zipped", o]) for o in values} == values
    assert [r.reason for r in spark.read.parquet(f"{tmp_path}/out/reject").collect()] == ["null_value"]
    assert message_jobs.joined_parts(parts.where("not (offset = 3 and part_no = 1 and topic = 'plain')")).count() == len(whole) - 1


def test_parts_of_a_wide_partition_keep_their_order(spark, tmp_path):
    # Offsets too far apart for one task, so that the partition is packed in chunks.
    rows = [(b"k", b"%d" % o * 7, "t", 0, o * 900_001, NOW, 0, None) for o in range(10, 40)]
    spec = MirrorSpec(sink=file_sink(spark, f"{tmp_path}/sink", f"{tmp_path}/receipts"), progress_path=f"{tmp_path}/progress", limits=6, on_oversize="split")
    mirror_records(spec, spark.createDataFrame(rows, schemas.LOG), epoch=0)
    sent = spark.read.parquet(f"{tmp_path}/sink")
    ordered = sorted((r.batch_no, r.position, r.offset, int(r.properties["part_no"]), bytes(r.body)) for r in sent.collect())
    assert [(o, p) for _, _, o, p, _ in ordered] == sorted((o, p) for _, _, o, p, _ in ordered)
    assert b"".join(body for *_, body in ordered) == b"".join(r[1] for r in rows)
    assert spark.read.parquet(f"{tmp_path}/progress").first().n_records == 30


def test_replay_starts_at_the_first_record_of_the_time(spark, tmp_path):
    data = str(tmp_path / "data")
    log = [("a", 1, b"old", NOW - HOUR), ("a", 2, None, NOW), ("a", 3, b"late", NOW - HOUR), ("a", 4, b"much too long", NOW), ("b", 1, b"old", NOW - HOUR)]
    write(spark, data, log, [], [("a", None, 8), ("b", None, None)])
    found = message_jobs.replay_from_time(spark, data, start="2026-03-06 00:00:00+00:00", out=str(tmp_path / "out")).collect()
    assert [(r.topic, r.offset, bytes(r.body)) for r in found] == [("a", 3, b"late")]
    assert {(r.offset, r.reason) for r in spark.read.parquet(f"{tmp_path}/out/reject").collect()} == {(2, "null_value"), (4, "oversize")}


def test_first_blocking_record_per_partition(spark, tmp_path):
    data = str(tmp_path / "data")
    log = [("a", o, v, NOW) for o, v in enumerate([None, b"ok", b"ok", b"much too long", None, b"ok"])]
    log += [("b", 0, b"ok", NOW), ("z", 0, b"x" * 400, NOW), ("z", 1, bytes(range(200)), NOW)]
    write(spark, data, log + log, [("a", 1)], [("a", None, 8), ("b", None, 8), ("z", "gzip", 100)])
    found = {r.topic: tuple(r)[2:] for r in position_jobs.mirror_blockers(spark, data).select(
        "topic", "partition", "blocked_offset", "reason", "value_bytes", "n_before", "n_behind", "n_blocking").collect()}
    assert found == {"a": (3, "too_large", 13, 2, 2, 2), "z": (1, "too_large", 200, 1, 0, 1)}


def test_deep_and_long_json_is_json():
    assert is_json(b"[" * 200_000 + b"]" * 200_000) and not is_json(b"[" * 200_000 + b"]" * 199_999)
    assert is_json(b"1" * 10_000) and is_json(b"-0.5e+9") and not is_json(b"01")


CASES = ['{}', '[]', '{"a":[1,{"b":null}],"c":"\\u00e9\\n"}', ' [1 , 2 ]', '"x"', '[1,]', '[,1]', '{"a"}', '{"a":}', '{"a":1,}', '{1:2}', '[1 2]',
         '{"a":1 "b":2}', '[}', '{]', '1 2', '', '[1]]', ':', '["a":1]', '{"a":1}}', '"\\x"', '"a\tb"', 'nul', '[true,false]', '{"a"::1}', '{{}:1}']


@pytest.mark.parametrize("text", CASES)
def test_deep_check_agrees_with_the_decoder(text):
    try:
        json.loads(text)
        expected = True
    except ValueError:
        expected = False
    assert is_deep_json(text.strip()) == expected == is_json(text.encode())
