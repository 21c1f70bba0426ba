"""Connected components of a graph of links, as alternating star contractions.

Distributed union-find: each round points every node at the smallest node it knows of, first
through its larger neighbours, then through its smaller ones, until all components are stars.
The number of rounds grows with the logarithm of the longest chain. Links stay in tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logferry.llm.tables import stored


def smallest_neighbour(links: DataFrame) -> DataFrame:
    """Links ``u``, ``v`` with ``m``, the smallest of ``u`` and all its ``v``.

    The minimum is aggregated before it is joined back, so the links of a hub are spread.
    """
    least = stored(links.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("m")), "star-centres")
    return links.join(least, "u")


def fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest node, for every node of ``links`` (``a``, ``b``).

    Links of a node with itself and links with a null end are ignored, repeated links count once.
    """
    larger_first = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    stars = stored(larger_first.distinct(), "links")
    before = fingerprint(stars)
    while before[0]:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = smallest_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = stored(large.where("u <> v").distinct(), "large-stars")
        small = smallest_neighbour(large)
        small = small.select(F.explode(F.array("v", "u")).alias("u"), F.col("m").alias("v"))
        stars = stored(small.where("u <> v").distinct(), "small-stars")
        after = fingerprint(stars)
        if after == before:
            break
        before = after
    members = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    centres = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return members.unionByName(centres)
