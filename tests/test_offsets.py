"""Offset ranges, positions, resuming and advancing."""

from logferry.operators.offsets import advance_offsets, latest_positions, offset_ranges, resume_from


def test_ranges_are_counted_not_subtracted(spark):
    log = spark.createDataFrame([("t", 0, 5), ("t", 0, 6), ("t", 0, 9), ("t", 0, 9)], "topic string, partition int, offset bigint")
    r = offset_ranges(log).first()
    assert (r.from_offset, r.until_offset, r.n_records) == (5, 10, 3)


def test_latest_position_prefers_larger_offset_on_equal_time(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 1)
    t1 = dt.datetime(2026, 3, 2)
    commits = spark.createDataFrame(
        [("g", "t", 0, 50, t1), ("g", "t", 0, 70, t1), ("g", "t", 0, 90, t0)],
        "group_id string, topic string, partition int, committed_offset bigint, commit_time timestamp",
    )
    assert latest_positions(commits).first().committed_offset == 70


def test_resume_earliest_and_latest(spark):
    log = spark.createDataFrame(
        [("t", p, o) for p in (0, 1) for o in range(100, 105)], "topic string, partition int, offset bigint"
    )
    pos = spark.createDataFrame([("t", 0, 103)], "topic string, partition int, committed_offset bigint")
    earliest = {(r.partition, r.offset) for r in resume_from(log, pos).collect()}
    assert earliest == {(0, 103), (0, 104)} | {(1, o) for o in range(100, 105)}
    latest = {(r.partition, r.offset) for r in resume_from(log, pos, default="latest").collect()}
    assert latest == {(0, 103), (0, 104)}
    expired = spark.createDataFrame([("t", 0, 3)], "topic string, partition int, committed_offset bigint")
    assert resume_from(log, expired, default="latest").count() == 5


def test_advance_never_moves_backwards(spark):
    pos = spark.createDataFrame([("g", "t", 0, 50), ("g", "t", 1, 80)], "group_id string, topic string, partition int, committed_offset bigint")
    ranges = spark.createDataFrame([("g", "t", 0, 60), ("g", "t", 1, 70), ("g", "t", 2, 5)], "group_id string, topic string, partition int, until_offset bigint")
    got = {r.partition: (r.committed_offset, r.changed) for r in advance_offsets(pos, ranges).collect()}
    assert got == {0: (60, True), 1: (80, False), 2: (5, True)}
