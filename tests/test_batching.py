"""The Spark packer against sequential next-fit, over chunks, groups and send layouts."""

import random

import pytest

from logferry.operators import packing_kernel as K
from logferry.operators.batching import batch_inventory, next_fit_batches, restarting_batches, send_groups

SCHEMA = "topic string, partition int, offset bigint, size_bytes bigint, body binary"


def _events(spark, parts):
    rows = []
    for (topic, part), sizes_offsets in parts.items():
        for off, size in sizes_offsets:
            rows.append((topic, part, off, size, bytes(min(size, 3))))
    return spark.createDataFrame(rows, SCHEMA)


def _expected(parts, limit):
    out = {}
    for key, so in parts.items():
        so = sorted(so)
        for (off, _), b in zip(so, K.sequential_next_fit([s for _, s in so], limit)):
            out[(key[0], key[1], off)] = b
    return out


def _random_parts(seed, n_parts=3, n=60):
    rng = random.Random(seed)
    parts = {}
    for p in range(n_parts):
        off = rng.randint(0, 50)
        rows = []
        for _ in range(rng.randint(1, n)):
            off += rng.choice([1, 1, 1, 2, 7])
            rows.append((off, rng.choice([0, 1, 2, 3, 5, 8, 9, 10, 11, 14])))
        parts[("t", p)] = rows
    return parts


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("chunk,group", [(1 << 20, 4096), (5, 2), (13, 3)])
def test_matches_sequential_next_fit(spark, seed, chunk, group):
    parts = _random_parts(seed)
    got = next_fit_batches(_events(spark, parts), 10, chunk_offsets=chunk, scan_group=group).collect()
    assert {(r.topic, r.partition, r.offset): r.batch_no for r in got} == _expected(parts, 10)
    assert all(r.oversize == (r.size_bytes > 10) for r in got)


def test_edge_cases_from_the_definition(spark):
    cases = [[4, 6], [4, 7], [6, 6, 6], [6, 5, 4], [3, 11, 3], [11, 3], [11, 0], [0, 0, 10, 0]]
    parts = {("t", i): [(100 + 3 * j, s) for j, s in enumerate(c)] for i, c in enumerate(cases)}
    got = next_fit_batches(_events(spark, parts), 10, chunk_offsets=4, scan_group=2).collect()
    assert {(r.topic, r.partition, r.offset): r.batch_no for r in got} == _expected(parts, 10)


def test_empty_input_gives_no_batches(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert next_fit_batches(empty, 10).count() == 0


@pytest.mark.parametrize("chunk", [1 << 20, 6])
def test_send_layout_keeps_batches_whole_and_ordered(spark, chunk):
    parts = _random_parts(7, n_parts=2, n=80)
    laid = send_groups(_events(spark, parts), 10, chunk_offsets=chunk, scan_group=2)
    rows = laid.collect()
    assert {(r.topic, r.partition, r.offset): r.batch_no for r in rows} == _expected(parts, 10)
    per_task = laid.rdd.mapPartitions(lambda it: [[(r.topic, r.partition, r.batch_no, r.offset, r.position) for r in it]]).collect()
    seen = set()
    for task in per_task:
        keys = [(t, p, b) for t, p, b, _, _ in task]
        for k in set(keys):
            assert k not in seen, "a batch is split across tasks"
        seen.update(keys)
        for (t, p, b, off, pos), nxt in zip(task, task[1:]):
            if (t, p, b) == nxt[:3]:
                assert nxt[3] > off and nxt[4] == pos + 1
    firsts = [r for r in rows if r.position == 0]
    assert len(firsts) == len({(r.topic, r.partition, r.batch_no) for r in rows})


def test_restarting_batches_never_span_chunks(spark):
    parts = _random_parts(11, n_parts=2, n=80)
    got = restarting_batches(_events(spark, parts), 10, restart_every=20).collect()
    by_chunk = {}
    for r in got:
        by_chunk.setdefault((r.topic, r.partition, r.chunk), []).append((r.offset, r.size_bytes, r.batch_no))
    for rows in by_chunk.values():
        rows.sort()
        assert [b for _, _, b in rows] == K.sequential_next_fit([s for _, s, _ in rows], 10)


def test_inventory_laws(spark):
    parts = _random_parts(5, n_parts=2, n=80)
    inv = batch_inventory(next_fit_batches(_events(spark, parts), 10)).orderBy("topic", "partition", "batch_no").collect()
    for a, b in zip(inv, inv[1:]):
        assert a.oversize or a.bytes <= 10
        if (a.topic, a.partition) == (b.topic, b.partition):
            first_next = [s for o, s in parts[(b.topic, b.partition)] if o == b.first_offset][0]
            assert a.bytes + first_next > 10


@pytest.mark.parametrize("records_per_batch", [1, 3, 10000])
def test_arrow_batch_size_does_not_change_the_result(spark, records_per_batch):
    parts = _random_parts(21, n_parts=2, n=70)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(records_per_batch))
    try:
        plain = next_fit_batches(_events(spark, parts), 10, chunk_offsets=9, scan_group=2).collect()
        laid = send_groups(_events(spark, parts), 10, chunk_offsets=9, scan_group=2).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    exp = _expected(parts, 10)
    assert {(r.topic, r.partition, r.offset): r.batch_no for r in plain} == exp
    assert {(r.topic, r.partition, r.offset): r.batch_no for r in laid} == exp
    by_batch = {}
    for r in laid:
        by_batch.setdefault((r.topic, r.partition, r.batch_no), []).append((r.offset, r.position))
    for rows in by_batch.values():
        rows.sort()
        assert [p for _, p in rows] == list(range(len(rows)))


def test_input_partitioning_does_not_change_the_result(spark):
    parts = _random_parts(33, n_parts=3, n=50)
    exp = _expected(parts, 10)
    for n in (1, 7):
        ev = _events(spark, parts).repartition(n)
        got = next_fit_batches(ev, 10, chunk_offsets=11, scan_group=2).collect()
        assert {(r.topic, r.partition, r.offset): r.batch_no for r in got} == exp
