"""Translating positions in the source log into positions in the mirrored sink.

A group has read the events below its position in their source partition. The positions of all
groups cut each source partition into a few ranges, and every event falls into one of them. So
events are counted once per range, whatever the number of groups, and only the counts are joined
with the groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logferry.operators.dedup import COORD, has_coordinate
from logferry.operators.offsets import KEYS
from logferry.operators.scans import with_prior_max


def with_range_start(events: DataFrame, cuts: DataFrame, keys: list[str], order: str, out: str) -> DataFrame:
    """Add ``out``: the greatest of the ``cuts`` (columns ``keys`` and ``cut``) at or below ``order``,
    null below all of them. Both sides are merged in order, so an event meets one cut only."""
    columns = events.columns
    marks = cuts.select(*keys, "cut").distinct().withColumn("_at", F.col("cut") * 2)
    both = events.withColumn("_at", F.col(order) * 2 + 1).unionByName(marks, allowMissingColumns=True)
    found = with_prior_max(both, keys, "_at", "cut", out)
    return found.where("cut is null").select(*columns, out)


def sink_positions(events: DataFrame, positions: DataFrame) -> DataFrame:
    """Per ``group_id`` and ``hub_partition``: ``start_sequence``, from where on the group meets every
    event that it has not read; ``n_unread``, how many records those are; ``n_reread``, how many
    events it will see again.

    ``positions`` has the ``committed_offset`` of every group per source partition. A group reads
    all partitions of the topics in which it has a position. Events without source coordinates
    count for nobody. A sink partition without unread events starts behind its last event.
    """
    groups = positions.select("group_id", *KEYS, F.col("committed_offset").alias("position"))
    readers = groups.select("group_id", "topic").distinct()
    known = events.where(has_coordinate(events)).select("hub_partition", "sequence_number", *COORD)
    read = F.coalesce(F.col("position") > F.coalesce("range", F.lit(-1)), F.lit(False))

    def per_group(counts: DataFrame) -> DataFrame:
        return counts.join(readers, "topic").join(groups, ["group_id", *KEYS], "left")

    cuts = groups.withColumnRenamed("position", "cut")
    ranged = with_range_start(known, cuts, KEYS, "offset", "range")
    once = ranged.groupBy("hub_partition", *COORD, "range").agg(F.min("sequence_number").alias("first"))
    unread = per_group(once.groupBy("hub_partition", *KEYS, "range").agg(F.min("first").alias("first"), F.count("*").alias("n"))).where(~read)
    unread = unread.groupBy("group_id", "hub_partition").agg(F.min("first").alias("first"), F.sum("n").alias("n_unread"))

    ends = events.groupBy("hub_partition").agg((F.max("sequence_number") + 1).alias("end"))
    asked = groups.select("group_id").distinct().crossJoin(ends)  # the rows of the result
    starts = asked.join(unread, ["group_id", "hub_partition"], "left").select(
        "group_id", "hub_partition", F.coalesce("first", "end").alias("start_sequence"), F.coalesce("n_unread", F.lit(0)).alias("n_unread")
    )
    seen = with_range_start(ranged, starts.withColumnRenamed("start_sequence", "cut"), ["hub_partition"], "sequence_number", "since")
    counts = seen.where("since is not null").groupBy("hub_partition", "since", *KEYS, "range").agg(F.count("*").alias("n"))
    again = per_group(counts).where(read).join(starts, ["group_id", "hub_partition"]).where("since >= start_sequence")
    again = again.groupBy("group_id", "hub_partition").agg(F.sum("n").alias("n_reread"))
    return starts.join(again, ["group_id", "hub_partition"], "left").na.fill(0, ["n_reread"])
