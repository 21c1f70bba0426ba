"""Offsets: ranges a read covers, group positions, resuming and advancing them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logferry.operators.joins import join_small

KEYS = ["topic", "partition"]


def offset_ranges(log: DataFrame) -> DataFrame:
    """Half-open range per partition: least offset, greatest plus one, distinct offsets.

    Offsets can have gaps, so the record count is counted, never subtracted.
    """
    return log.groupBy(*KEYS).agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count_distinct("offset").alias("n_records"),
    )


def latest_positions(commits: DataFrame, *, group_id: str | None = None) -> DataFrame:
    """Current position per ``(group_id, topic, partition)``: the committed offset of the latest
    commit by ``commit_time``, the larger offset among commits with that time."""
    if group_id is not None:
        commits = commits.where(F.col("group_id") == group_id)
    return commits.groupBy("group_id", *KEYS).agg(
        F.max_by(F.struct("commit_time", "committed_offset"), F.struct("commit_time", "committed_offset")).alias("_l"),
    ).select("group_id", *KEYS, F.col("_l.committed_offset").alias("committed_offset"), F.col("_l.commit_time").alias("commit_time"))


def log_bounds(log: DataFrame) -> DataFrame:
    """Per partition: first stored offset and one past the last."""
    return log.groupBy(*KEYS).agg(
        F.min("offset").alias("log_start"), (F.max("offset") + 1).alias("log_end")
    )


def resume_from(log: DataFrame, positions: DataFrame, *, default: str = "earliest") -> DataFrame:
    """Records at or above each partition's position.

    A partition without a position starts at its first record (``default="earliest"``) or
    contributes nothing (``"latest"``, as a start from the end of the log would). A position
    below the first stored offset (expired) takes every stored record of the partition.
    The position table has one row per partition: it is broadcast after a row-count check,
    and beyond the bound joined with a shuffle whose skewed keys AQE splits.
    """
    if default not in ("earliest", "latest"):
        raise ValueError("default must be 'earliest' or 'latest'")
    pos = positions.select(*KEYS, F.col("committed_offset").alias("_pos"))
    how = "left" if default == "earliest" else "inner"
    joined = join_small(log, pos, KEYS, how)
    keep = F.col("offset") >= F.col("_pos")
    if default == "earliest":
        keep = F.col("_pos").isNull() | keep
    return joined.where(keep).drop("_pos")


def advance_offsets(positions: DataFrame, ranges: DataFrame) -> DataFrame:
    """Merge delivered ranges into committed positions without ever moving one backwards.

    ``positions``: ``group_id, topic, partition, committed_offset``; ``ranges``: ``group_id,
    topic, partition, until_offset``. Returns one row per partition that has either, with
    the new ``committed_offset`` and ``changed``.
    """
    p = positions.select("group_id", *KEYS, F.col("committed_offset").alias("_old"))
    r = ranges.groupBy("group_id", *KEYS).agg(F.max("until_offset").alias("_until"))
    m = p.join(r, ["group_id", *KEYS], "full")
    new = F.greatest(F.col("_old"), F.col("_until"))
    return m.select(
        "group_id",
        *KEYS,
        new.alias("committed_offset"),
        (F.col("_old").isNull() | (new != F.col("_old"))).alias("changed"),
    )


def takeover_starts(bounds: DataFrame, positions: DataFrame, progress: DataFrame | None = None) -> DataFrame:
    """Where a new mirror must start in every partition to go on after a consumer group.

    ``bounds`` are the stored offsets (:func:`log_bounds`), ``positions`` the group's
    ``committed_offset`` per partition. ``origin`` says why: ``committed`` for a position from the
    first offset to one past the last, ``out_of_range`` for another one (expired, or of an older
    log) and ``no_commit`` both start at the first offset. Where the mirror has recorded
    ``progress`` of its own (``until_offset``), that comes first, as ``progress``, even if a reset
    moved the group since; progress that has expired starts at the first offset, too.
    """
    found = bounds.join(positions.select(*KEYS, "committed_offset"), KEYS, "left")
    own = F.lit(None).cast("bigint")
    if progress is not None:
        found, own = found.join(progress.select(*KEYS, F.col("until_offset").alias("own")), KEYS, "left"), F.col("own")
    usable = F.col("committed_offset").between(F.col("log_start"), F.col("log_end"))
    start = F.when(own.isNotNull(), F.greatest(own, "log_start")).when(usable, F.col("committed_offset")).otherwise(F.col("log_start"))
    origin = (
        F.when(own.isNotNull(), "progress").when(usable, "committed")
        .when(F.col("committed_offset").isNotNull(), "out_of_range").otherwise("no_commit")
    )
    return found.select(*KEYS, start.alias("start_offset"), origin.alias("origin"))


def start_map(starts: DataFrame) -> dict[str, dict[int, int]]:
    """``{topic: {partition: start_offset}}`` for the broker reader, which takes it as one option.
    There is one row per partition."""
    found: dict[str, dict[int, int]] = {}
    for r in starts.select(*KEYS, "start_offset").collect():
        found.setdefault(r.topic, {})[r.partition] = r.start_offset
    return found
