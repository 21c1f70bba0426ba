"""Taking over from a group, failing consumers over, repairing and seeding a sink. Rows are made up."""

import collections
import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from logferry.operators.batching import next_fit_within
from logferry.operators.dedup import last_states, needing_repair
from logferry.operators.failover import sink_positions
from logferry.operators.offsets import log_bounds, start_map, takeover_starts
from logferry.operators.packing_kernel import sequential_next_fit
from logferry.plans import message_jobs
from logferry.schemas import LOG
from logferry.sources.log import OptionError, validate_options
from logferry.streaming.progress import ProgressTable

NOW = dt.datetime(2026, 3, 3)


def log_of(spark, rows):
    return spark.createDataFrame([(key, value, "t", p, o, NOW, 0, None) for p, o, key, value in rows], LOG)


def test_broker_options_of_a_takeover(spark, tmp_path):
    bounds = log_bounds(log_of(spark, [(p, o, None, b"v") for p in range(5) for o in (10, 20)]))
    committed = spark.createDataFrame([("t", 0, 15), ("t", 1, 3), ("t", 2, 21), ("t", 3, 22), ("gone", 0, 1)], "topic string, partition int, committed_offset long")
    starts = takeover_starts(bounds, committed)
    found = {r.partition: (r.start_offset, r.origin) for r in starts.collect()}
    assert found == {0: (15, "committed"), 1: (10, "out_of_range"), 2: (21, "committed"), 3: (10, "out_of_range"), 4: (10, "no_commit")}
    options = validate_options(["t"], brokers="b:9092", starts=start_map(starts)).kafka_reader_options()
    assert json.loads(options["startingOffsets"]) == {"t": {"0": 15, "1": 10, "2": 21, "3": 10, "4": 10}}
    with pytest.raises(OptionError):
        validate_options(["t", "other"], brokers="b:9092", starts=start_map(starts))
    # After a restart the mirror's own progress counts, where it has any.
    progress = ProgressTable(str(tmp_path / "progress"))
    Range = collections.namedtuple("Range", "topic partition from_offset until_offset n_records")
    progress.record(spark, [Range("t", 0, 15, 18, 1), Range("t", 1, 5, 7, 2)], epoch=0)
    later = {r.partition: (r.start_offset, r.origin) for r in takeover_starts(bounds, committed, progress.positions(spark)).collect()}
    assert later == found | {0: (18, "progress"), 1: (10, "progress")}


def test_failover_positions_equal_a_walk_over_the_sink(spark):
    rng = random.Random(5)
    events, sequence = [], collections.Counter()
    for _ in range(400):
        hub = rng.randrange(3)
        source = ("a", rng.randrange(2), rng.randrange(60)) if rng.random() < 0.9 else ("b" if rng.random() < 0.5 else None, None, 7)
        events.append((hub, sequence[hub], *source))
        sequence[hub] += 1
    events.append((3, 0, None, None, None))
    groups = {"early": {("a", 0): 0}, "mid": {("a", 0): 30, ("a", 1): 12}, "done": {("a", 0): 60, ("a", 1): 60}, "elsewhere": {("c", 0): 4}}
    positions = [(g, *k, p) for g, ps in groups.items() for k, p in ps.items()]
    found = sink_positions(
        spark.createDataFrame(events, "hub_partition int, sequence_number long, topic string, partition int, offset long"),
        spark.createDataFrame(positions, "group_id string, topic string, partition int, committed_offset long"),
    )
    expected = set()
    for group, own in groups.items():
        for hub in range(4):
            mine = [e for e in events if e[0] == hub and None not in e and e[2] in {t for t, _ in own}]
            unread = [e for e in mine if e[4] >= own.get((e[2], e[3]), 0)]
            start = min((e[1] for e in unread), default=max(e[1] for e in events if e[0] == hub) + 1)
            again = [e for e in mine if e not in unread and e[1] >= start]
            expected.add((group, hub, start, len({e[2:] for e in unread}), len(again)))
    assert {tuple(r) for r in found.select("group_id", "hub_partition", "start_sequence", "n_unread", "n_reread").collect()} == expected


def test_last_states_equal_a_replay(spark):
    rng = random.Random(2)
    rows = [(rng.randrange(2), o, rng.choice([None, b"", b"a", b"b", b"c"]), rng.choice([None, b"", b"v%d" % o])) for o in range(80)]
    state, unkeyed = {}, set()
    for p, o, key, value in rows:
        if key is not None:
            state[p, key] = (p, o, key, value)
        elif value is not None:
            unkeyed.add((p, o, key, value))
    found = last_states(log_of(spark, rows + rows[::3]).repartition(3)).collect()
    got = [(r.partition, r.offset, r.key and bytes(r.key), r.value and bytes(r.value)) for r in found]
    expected = {(p, o, k or k, v or v) for p, o, k, v in (*unkeyed, *state.values()) if v is not None}
    assert len(got) == len(expected) and {(p, o) for p, o, *_ in got} == {(p, o) for p, o, *_ in expected}
    assert {x[3] or b"" for x in got} == {x[3] for x in expected}


def test_what_needs_repair(spark):
    schema = "topic string, partition int, offset long, digest string"
    records = spark.createDataFrame([("t", 0, o, None if o == 5 else f"d{o}") for o in range(6)] + [("t", 0, 0, "d0")], schema)
    sink = [("t", 0, 0, "d0"), ("t", 0, 0, "other"), ("t", 0, 1, "other"), ("t", 0, 2, None), ("t", 0, 5, None), ("t", 0, 9, "d9")]
    found = {r.offset: r.reason for r in needing_repair(records, spark.createDataFrame(sink, schema)).collect()}
    assert found == {1: "damaged", 2: "damaged", 3: "missing", 4: "missing", 5: "damaged"}


def test_a_repaired_sink_needs_nothing_more(spark, tmp_path):
    from logferry.plans.common import load_settings

    data = f"{tmp_path}/data"
    log = [(b"k", b"v%d" % o, topic, 0, o, NOW, 0, None) for topic in ("plain", "zipped") for o in range(6)]
    spark.createDataFrame([*log, (b"k", None, "plain", 0, 6, NOW, 0, None)], LOG).write.parquet(f"{data}/log_records.parquet")
    from logferry import schemas

    hub = [(0, o, NOW, "plain", 0, o, b"v%d" % o if o != 2 else b"cut", {}) for o in range(5)] + [(1, 0, NOW, "zipped", 0, 0, b"v0", {})]
    spark.createDataFrame(hub, schemas.HUB_EVENT).write.parquet(f"{data}/hub_events.parquet")
    commits = [("mirror-prod", "plain", 0, 7, NOW, None), ("mirror-prod", "zipped", 0, 3, NOW, None)]
    spark.createDataFrame(commits, schemas.GROUP_COMMIT).write.parquet(f"{data}/group_commits.parquet")
    configs = [(t, "bytes", "bytes", codec, True, None, "delete", -1, NOW, None) for t, codec in (("plain", None), ("zipped", "GZIP"))]
    spark.createDataFrame(configs, schemas.TOPIC_CONFIG).write.parquet(f"{data}/topic_configs.parquet")
    assert load_settings(spark, data).gzip_enabled() == ["zipped"]
    out = f"{tmp_path}/out"
    sent = {(r.topic, r.offset): r.reason for r in message_jobs.sink_repair(spark, data, out=out).collect()}
    assert sent == {("plain", 2): "damaged", ("plain", 5): "missing", ("zipped", 0): "damaged", ("zipped", 1): "missing", ("zipped", 2): "missing"}
    assert [(r.offset, r.reason) for r in spark.read.parquet(f"{out}/reject").collect()] == [(6, "null_value")]
    assert message_jobs.sink_repair(spark, data, out=out).count() == 0


def test_seed_hands_over_behind_the_last_record(spark, sf001, tmp_path):
    rows = message_jobs.compacted_topic_seed(spark, sf001, out=str(tmp_path)).collect()
    log = spark.read.parquet(f"{sf001}/log_records.parquet").where("topic = 'inventory-updates'")
    ends = {(r.topic, r.partition): r.end for r in log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end")).collect()}
    positions = ProgressTable(f"{tmp_path}/progress").positions(spark).collect()
    assert rows and {(r.topic, r.partition): r.until_offset for r in positions} == ends


def test_packing_restarts_where_the_data_say_so(spark):
    sizes = [(i * 7919) % 50 for i in range(900)]
    hours = [i // 170 * 3600 for i in range(900)]
    events = spark.createDataFrame([("t", 0, o, s, h) for o, (s, h) in enumerate(zip(sizes, hours))], "topic string, partition int, offset long, size_bytes long, hour long")
    found = next_fit_within(events, "hour", 100, chunk_offsets=32, scan_group=2).collect()
    expected = {h: sequential_next_fit([s for s, at in zip(sizes, hours) if at == h], 100) for h in set(hours)}
    for hour, numbers in expected.items():
        assert [r.batch_no for r in sorted(found, key=lambda r: r.offset) if r.hour == hour] == numbers
