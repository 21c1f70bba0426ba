"""From banded signatures to classes of linked texts, without a pair for every two members.

First every text meets the smallest text of each of its bands, the band's pivot. That joins nearly
all of a group at the cost of one pair for each member and band. Texts that met the same pivot but
are still in different classes may be linked to each other, and those of one class to any of the
other. So each such group is brought together as a whole: every text travels once for each group,
not once for each pair, and a task compares all of them by an index of their shingles. Groups of
more text than one task should hold are cut into blocks, and every two blocks meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logferry.llm.bloom import bitmap, bits_for, tester
from logferry.llm.components import connected_components
from logferry.llm.tables import stored
from logferry.llm.text import mix, similarity, slices

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
POSITIVE = (1 << 63) - 1
#: Text that a group may have, in bytes, before it is cut into blocks of about this size.
BLOCK_BYTES = 1 << 18
#: Shared shingles that are counted in one step when texts are compared, unless one text has more.
COMPARED_AT_ONCE = 1 << 20


def filtered(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``wanted``, found without a shuffle."""
    number = F.xxhash64(key).bitwiseAND(F.lit(POSITIVE))
    may_hold = tester(rows, bitmap(wanted.select(number), bits_for(wanted.count())))
    return rows.withColumn("number", number).where(may_hold("number")).drop("number")


def verifier(shingles: Callable, threshold: float) -> Callable:
    """A task function that keeps the pairs of texts of at least this exact weighted Jaccard similarity."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(slices(batches, "text_a"), "text_b"):
            (left, i), (right, j) = shingles(part["text_a"]), shingles(part["text_b"])
            near = [similarity(left[i[k] : i[k + 1]], right[j[k] : j[k + 1]]) >= threshold for k in range(part.num_rows)]
            yield part.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return verify


def elements(ordered: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Numbers of the shingles of sorted texts, in which each occurrence in a text counts as one of its own."""
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    first = np.maximum.accumulate(np.where(new, np.arange(len(ordered)), 0))
    return mix(ordered + (np.arange(len(ordered)) - first).astype(np.uint64) * GOLDEN)


def ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All whole numbers from each start up to its end, and which range each belongs to."""
    sizes = ends - starts
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(owner)) + (starts - np.cumsum(sizes) + sizes)[owner], owner


def joining_links(ordered: np.ndarray, bounds: np.ndarray, classes: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Links between ``classes`` that join all of them that similar texts connect, and no more.

    Text i has the sorted shingles from ``bounds[i]`` to ``bounds[i + 1]``. Several texts at a time are
    compared with all others; when only texts of one class are left, all pairs of two classes are done.
    """
    sizes = np.diff(bounds)
    numbers = elements(ordered, bounds)
    order = np.argsort(numbers)
    new = np.ones(len(order), bool)
    new[1:] = numbers[order[1:]] != numbers[order[:-1]]
    holders = np.repeat(np.arange(len(sizes)), sizes)[order]  # texts by shingle
    first = np.flatnonzero(new)
    held = np.diff(np.append(first, len(order)))
    shingle = np.empty(len(order), np.int64)
    shingle[order] = np.cumsum(new) - 1

    owners = np.repeat(np.arange(len(sizes)), sizes)
    common = held[shingle] > 1  # only these are in another text too
    owners, shingle = owners[common], shingle[common]
    bounds = np.searchsorted(owners, np.arange(len(sizes) + 1))
    work = np.bincount(owners, held[shingle], len(sizes)) + len(sizes)

    labels, links = classes.copy(), []
    _, number, members = np.unique(classes, return_inverse=True, return_counts=True)
    left = np.argsort(members[number], kind="stable")  # small classes first
    while len(left) and (labels[left] != labels[left[0]]).any():
        n = max(1, int(np.searchsorted(np.cumsum(work[left]), COMPARED_AT_ONCE, side="right")))
        texts, left = left[:n], left[n:]
        at, place = ranges(bounds[texts], bounds[texts + 1])
        own = shingle[at]
        met, entry = ranges(first[own], first[own] + held[own])
        shared = np.bincount(place[entry] * len(sizes) + holders[met], minlength=n * len(sizes)).reshape(n, -1)
        near = shared / np.maximum(sizes + sizes[texts][:, None] - shared, 1) >= threshold
        one, other = np.nonzero(near & (labels != labels[texts][:, None]))
        one = texts[one]
        while len(one):
            into, label = labels[one[0]], labels[other[0]]
            links.append((int(into), int(label)))
            labels[labels == label] = into
            apart = labels[one] != labels[other]
            one, other = one[apart], other[apart]
    return links


def links_within(groups: DataFrame, texts: DataFrame, shingles: Callable, threshold: float) -> DataFrame:
    """Links ``a``, ``b`` between the classes of similar texts that are in the same group.

    ``groups`` has ``group``, ``row`` and ``class``.
    """
    sized = groups.join(texts.select("row", F.octet_length("text").alias("bytes")), "row")
    blocks = stored(sized.groupBy("group").agg(F.greatest(F.lit(1), F.ceil(F.sum("bytes") / BLOCK_BYTES).cast("int")).alias("blocks")), "group-blocks")
    placed = groups.join(blocks, "group").withColumn("own", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).where("blocks = 1 OR own <> other")
    placed = placed.select("row", "class", "group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(met: pa.Table) -> pa.Table:
        ordered, bounds = shingles(met["text"].combine_chunks())
        found = joining_links(ordered, bounds, met["class"].to_numpy(), threshold)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    met = placed.join(texts, "row").select("group", "low", "high", "class", "text")
    return met.groupBy("group", "low", "high").applyInArrow(compare, "a long, b long")


def linked_classes(sketches: DataFrame, texts: DataFrame, shingles: Callable, threshold: float) -> DataFrame:
    """``node`` and ``component``, its smallest node, of all texts that have a link.

    ``sketches`` holds each text's number ``row`` and its ``bands``, and may repeat; ``texts`` holds its
    ``row`` and ``text``; texts without a sketch are ignored. ``shingles`` gives the sorted shingles of an
    array of texts and where each text starts.
    """
    banded = sketches.select("row", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("row").alias("first"), F.max("row").alias("last")).where("first < last")
    shared = stored(shared.select("band", "first"), "shared-bands")
    members = stored(filtered(banded, shared, "band").join(shared, "band"), "band-members")
    wanted = members.select("row").distinct()
    texts = stored(filtered(texts, wanted, "row").join(wanted, "row", "left_semi").dropDuplicates(["row"]), "candidate-texts")
    verify = verifier(shingles, threshold)

    def links(pairs: DataFrame) -> DataFrame:
        first = texts.select(F.col("row").alias("a"), F.col("text").alias("text_a"))
        second = texts.select(F.col("row").alias("b"), F.col("text").alias("text_b"))
        both = pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b")
        return stored(both.mapInArrow(verify, "a long, b long"), "links-found")

    tried = stored(members.where("row <> first").select(F.col("first").alias("a"), F.col("row").alias("b")).distinct(), "first-pairs")
    found = links(tried)
    classes = connected_components(found)

    placed = tried.join(classes.withColumnRenamed("node", "b"), "b", "left").select("a", F.col("b").alias("row"), F.coalesce("component", "b").alias("class"))
    placed = stored(placed, "pivot-classes")
    mixed = stored(placed.groupBy("a").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high"), "mixed-pivots")
    groups = stored(placed.join(mixed, "a", "left_semi").withColumnRenamed("a", "group"), "mixed-groups")
    more = stored(links_within(groups, texts, shingles, threshold), "class-links")
    if more.isEmpty():
        return classes
    merged = stored(connected_components(more), "merged-classes")
    moved = classes.join(merged.toDF("component", "into"), "component", "left").select("node", F.coalesce("into", "component").alias("component"))
    return moved.unionByName(merged.join(classes, "node", "left_anti"))


def band_hashes(signatures: np.ndarray, bands: int, mix: Callable) -> pa.ListArray:
    """For every signature one 63-bit hash of each of ``bands`` equal parts."""
    parts = signatures.reshape(len(signatures), bands, -1).astype(np.uint64)
    out = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2]).copy()
    for i in range(parts.shape[2]):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
    flat = (out & np.uint64(POSITIVE)).astype(np.int64).reshape(-1)
    return pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, bands, dtype=np.int32), flat)
