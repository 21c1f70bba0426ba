"""The tree of all beginnings that conversations share, for caching prompts and finding templates.

Conversations are cut into shards of neighbouring ids. A shard keeps, for every turn at every
position, a bitmap of the conversations that have it there. The tree is walked depth first: the
conversations of a node and the bitmap of a turn have those of a child in common, and the set
bits are counted. Nodes of different shards that stand for the same turns are then added up.
Turns are compared by 128 bits of their SHA-256 digest, and no text leaves its first task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logferry.llm.tables import stored

SHARD_CONVERSATIONS = 4096
ROOT = bytes(16)


@dataclass
class PrefixTrie:
    """``nodes``: ``node`` (its key), ``parent``, ``depth``, ``conv_id`` (smallest member),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_bytes``, what all
    members but one spend again on the turns in and below the node. ``ends``: ``node`` and
    ``conv_ids``, the conversations that end there; the lists of one node have ranges of ids that do
    not overlap, each in ascending order."""

    nodes: DataFrame
    ends: DataFrame


def shard_nodes(ids: list, turns: list[list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """The nodes of a few conversations: key, parent, depth, smallest id, members, bytes of the
    last turn and the ids that end there. ``turns`` holds digest and size of every turn."""
    postings, ended = defaultdict(int), defaultdict(int)
    for number, own in enumerate(turns):
        for depth, (digest, _) in enumerate(own):
            postings[depth, digest] |= 1 << number
        ended[len(own)] |= 1 << number
    waiting = [(ROOT, None, 0, 0, (1 << len(ids)) - 1)]
    while waiting:
        key, parent, depth, size, members = waiting.pop()
        left = members & ended.get(depth, 0)
        rest, ends = members ^ left, []
        while left:
            ends.append(ids[(left & -left).bit_length() - 1])
            left &= left - 1
        yield key, parent, depth, ids[(members & -members).bit_length() - 1], members.bit_count(), size, ends
        while rest:
            digest, size = turns[(rest & -rest).bit_length() - 1][depth]
            child = members & postings[depth, digest]
            waiting.append((sha256(key + digest).digest()[:16], key, depth + 1, size, child))
            rest ^= child


NODE = pa.schema([
    ("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()),
    ("n_convs", pa.int64()), ("size", pa.int64()), ("ends", pa.list_(pa.int64())),
])


def local_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of shards of at most ``SHARD_CONVERSATIONS``; rows come by conversation and turn."""
    ids, turns, rows = [], [], []

    def full():
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), NODE.types)], schema=NODE)

    for batch in batches:
        for conv_id, digest, size in zip(*(batch[c].to_pylist() for c in ("conv_id", "digest", "size"))):
            if not ids or ids[-1] != conv_id:
                if len(ids) == SHARD_CONVERSATIONS:
                    for rows in chunks(shard_nodes(ids, turns)):
                        yield full()
                    ids, turns = [], []
                ids.append(conv_id), turns.append([])
            if digest is not None:
                turns[-1].append((digest, size))
    if ids:
        for rows in chunks(shard_nodes(ids, turns)):
            yield full()


def chunks(rows: Iterator[tuple], size: int = 10_000) -> Iterator[list[tuple]]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield held
            held = []
    if held:
        yield held


def subtree_sums(shared: DataFrame) -> DataFrame:
    """``shared`` with ``leaves`` and ``saved`` summed over each node and all below it.

    Each round adds the sums of the nodes 1, 2, 4 ... levels down and doubles the distance that
    ``above`` looks up, so the number of rounds is the logarithm of the depth.
    """
    deepest = shared.agg(F.max("depth")).first()[0] or 0
    sums, step = shared, 1
    while step <= deepest:
        below = sums.where("above is not null").groupBy(F.col("above").alias("node"))
        below = below.agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        higher = sums.where("above is not null").select(F.col("node").alias("above"), F.col("above").alias("next"))
        joined = sums.join(below, "node", "left").join(higher, "above", "left")
        sums = stored(joined.select(
            "node", "depth", "conv_id", F.col("next").alias("above"),
            (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"),
        ), "subtree-sums")
        step *= 2
    return sums


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are ordered by ``turn``, null first; equal numbers by role and digest, and each repeated
    row is a turn. Null roles and texts count as empty. Rows without ``conv_id`` belong to no
    conversation and are left out. ``conversations`` may name further ``conv_id``, which have no
    turns and end at the root. Without any conversation there is no node. Turns of one
    conversation meet in one task, as 16 bytes each.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.left(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text), 256), F.lit(32)))
    items = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("turn"), role.alias("role"),
        digest.alias("digest"), F.octet_length(text).cast("long").alias("size"),
    )
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
        items = items.unionByName(named, allowMissingColumns=True)
    items = stored(items, "turns")
    ordered = items.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest")
    kinds = "node binary, parent binary, depth long, conv_id long, n_convs long, size long, ends array<long>"
    local = stored(ordered.select("conv_id", "digest", "size").mapInArrow(local_nodes, kinds), "shard-nodes")

    merged = local.groupBy("node", "parent", "depth", "size").agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    merged = stored(merged, "nodes")
    single = (F.col("n_convs") == 1).cast("long")
    children = merged.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"), F.sum(single).alias("single"))
    nodes = stored(merged.join(children, "node", "left").na.fill(0, ["n_children", "single"]), "nodes-with-children")
    # Below a node of one conversation there is one leaf and nothing to save, so only the others
    # are summed; a child of one conversation counts as a leaf of its parent.
    shared = nodes.where("n_convs > 1 or depth = 0").select(
        "node", "depth", "conv_id", F.col("parent").alias("above"),
        F.when(F.col("n_children") == 0, 1).otherwise(F.col("single")).alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
    )
    sums = subtree_sums(shared)
    above = sums.select(F.col("node").alias("parent"), F.col("conv_id").alias("shared_parent"))
    result = nodes.join(sums.select("node", "leaves", "saved"), "node", "left").join(above, "parent", "left").select(
        "node", "parent", "depth", "conv_id",
        F.when(F.col("depth") > 0, F.coalesce("shared_parent", "conv_id")).alias("parent_conv_id"),
        "n_convs", "n_children", F.coalesce("leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved", F.lit(0)).alias("saved_bytes"),
    )
    return PrefixTrie(result, local.where(F.size("ends") > 0).select("node", F.col("ends").alias("conv_ids")))
