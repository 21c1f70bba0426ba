"""Deduplication by source coordinate, never by body (equal payloads are distinct records).

All of these are aggregations with a map-side partial step, so a coordinate copied a great
many times is collapsed before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COORD = ["topic", "partition", "offset"]
FIRST_COPY_ORDER = ["enqueued_time", "hub_partition", "sequence_number"]


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``. Stored repeats of a coordinate are equal in
    every column, so any copy is the record."""
    return log.dropDuplicates(COORD)


def distinct_projection(log: DataFrame, *columns) -> DataFrame:
    """One row per record of only the named columns (or expressions) plus the coordinate.

    Stored repeats of a coordinate are equal in every column, so projecting first and then
    removing duplicate rows is the same as deduplicating by coordinate; it shuffles only the
    projected columns, and the aggregation is a hash aggregation on its keys.
    """
    names = {c for c in columns if isinstance(c, str)}
    cols = [c for c in COORD if c not in names] + list(columns)
    return log.select(*cols).distinct()


def copy_report(log: DataFrame) -> DataFrame:
    """Coordinates stored more than once, with their copy counts."""
    return (
        log.groupBy(*COORD)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def has_coordinate(events: DataFrame):
    return F.col("topic").isNotNull() & F.col("partition").isNotNull() & F.col("offset").isNotNull()


def first_copies(events: DataFrame, *, count_as: str | None = None) -> DataFrame:
    """For sink events with a source coordinate: the first copy of each coordinate (earliest
    ``enqueued_time``, then ``hub_partition``, then ``sequence_number``), all columns kept;
    ``count_as`` adds the number of copies."""
    cols = events.columns
    aggs = [F.min_by(F.struct(*cols), F.struct(*FIRST_COPY_ORDER)).alias("_first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    kept = events.where(has_coordinate(events)).groupBy(*COORD).agg(*aggs)
    out = [F.col(f"_first.{c}").alias(c) for c in cols]
    if count_as:
        out.append(F.col(count_as))
    return kept.select(*out)


def drop_redeliveries(events: DataFrame) -> DataFrame:
    """Keep one event per source coordinate (its first copy); events without a coordinate
    cannot be matched and are all kept. Columns are unchanged."""
    foreign = events.where(~has_coordinate(events))
    return first_copies(events).unionByName(foreign)


def last_states(log: DataFrame) -> DataFrame:
    """Of a compacted log, the records that are in force: per partition and key the one with the
    greatest offset, unless its value is null, which deletes the key. Records without a key
    replace nothing; each with a value stays.

    Only keys and offsets are aggregated; values are fetched for what is left.
    """
    last = log.where("key is not null").groupBy("topic", "partition", "key").agg(
        F.max(F.struct("offset", F.col("value").isNotNull().alias("live"))).alias("last")
    )
    kept = last.where("last.live").select("topic", "partition", F.col("last.offset").alias("offset"))
    unkeyed = log.where("key is null and value is not null").select(*COORD)
    return distinct_records(log.join(kept.unionByName(unkeyed).distinct(), COORD))


def needing_repair(records: DataFrame, delivered: DataFrame) -> DataFrame:
    """Records whose value the sink does not hold: their coordinate and a ``reason``, ``missing`` if
    no event has the coordinate, else ``damaged``.

    Both sides have the coordinate and a ``digest`` of the value, null where there is none or it
    cannot be read. Any number of copies is merged before the shuffle.
    """
    logged = records.select(*COORD, "digest", F.lit(True).alias("logged"), F.lit(False).alias("sunk"))
    both = logged.unionByName(delivered.select(*COORD, "digest", F.lit(False).alias("logged"), F.lit(True).alias("sunk")))
    values = both.groupBy(*COORD, "digest").agg(F.bool_or("logged").alias("logged"), F.bool_or("sunk").alias("sunk"))
    held = F.col("logged") & F.col("sunk") & F.col("digest").isNotNull()
    found = values.groupBy(*COORD).agg(F.bool_or("logged").alias("logged"), F.bool_or(held).alias("held"), F.bool_or("sunk").alias("seen"))
    return found.where("logged and not held").select(*COORD, F.when(F.col("seen"), "damaged").otherwise("missing").alias("reason"))
