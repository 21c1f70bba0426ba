"""Exact duplicates by two passes over digests with a Bloom filter of repeated ones.

The first pass counts filter positions and keeps, as a bitmap, those hit more than once; two
equal texts always hit the same positions, so a text whose positions were not all hit twice is
unique. The second pass sends only possible repeats through a shuffle and passes the rest
straight on. The bitmap has a fixed largest size; beyond it more unique rows take the longer
way, with the same result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from logferry.llm.bloom import bitmap, bits_for, tester
from logferry.llm.tables import stored, table
from logferry.llm.text import slices

#: Characters that do not count when texts are compared: tab to carriage return, and space.
IGNORED = b"\x09\x0a\x0b\x0c\x0d\x20"


def digest(text: str | None) -> bytes:
    """SHA-256 of the text without ignored characters; null counts as empty."""
    return hashlib.sha256((text or "").encode().translate(None, IGNORED)).digest()


def with_digests(rows: DataFrame, text_col: str) -> DataFrame:
    """``rows`` with ``_digest``, two numbers taken from it (``_h1``, ``_h2``) and ``_chars``, the
    code points of the text."""
    schema = StructType(rows.schema.fields + [StructField("_digest", BinaryType())] + [StructField(c, LongType()) for c in ("_h1", "_h2", "_chars")])
    column = rows.columns.index(text_col)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            texts = batch.column(column)
            digests = [digest(x.as_py()) for x in texts]
            numbers = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 4) & 0x7FFFFFFFFFFFFFFF
            chars = pc.fill_null(pc.utf8_length(texts), 0).cast(pa.int64())
            added = [pa.array(digests, pa.binary()), pa.array(numbers[:, 0]), pa.array(numbers[:, 1]), chars]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], schema.names)

    return rows.mapInArrow(add, schema)


def possibly_repeated(digests: DataFrame) -> Column:
    """Whether a row's text may occur more than once, given ``_h1`` and ``_h2`` of all rows.

    The first pass over the digests finds the filter positions that more than one row hits.
    """
    bits = bits_for(digests.count())
    hits = digests.select(F.explode(F.array(F.col("_h1") % bits, F.col("_h2") % bits)).alias("at"))
    repeated = hits.groupBy("at").count().where("count > 1").select("at")
    may_repeat = tester(digests, bitmap(repeated, bits))
    return may_repeat("_h1") & may_repeat("_h2")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The fate of every row: ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of equal texts the row with the most code points in its original text stays, then the one
    with the smallest id (null last), then any one row. Null counts as empty, and all empty
    texts are equal. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    digests = with_digests(rows, "_text").drop("_text").withColumn("_row", F.monotonically_increasing_id())
    digests = stored(digests, "text-digests")
    checked = stored(digests.withColumn("_repeated", possibly_repeated(digests)).drop("_h1", "_h2"), "marked-digests")
    best = F.min(F.struct(-F.col("_chars"), F.isnull("_id"), "_id", "_row")).alias("best")
    groups = checked.where("_repeated").groupBy("_digest").agg(F.count("*").alias("size"), best)
    # Stored, so that both sides of the join are plain exchanges and a huge group can be split.
    groups = stored(groups.where("size > 1").select("_digest", "size", F.col("best._id").alias("keep"), F.col("best._row").alias("first")), "copy-groups")
    single = [F.lit(None).cast("long").alias("size"), F.lit(None).cast(rows.schema["_id"].dataType).alias("keep"), F.lit(None).cast("long").alias("first")]
    repeats = checked.where("_repeated").join(groups, "_digest", "left").select("_id", "_digest", "_row", "size", "keep", "first")
    fates = checked.where("NOT _repeated").select("_id", "_digest", "_row", *single).unionByName(repeats)
    return fates.select(
        F.col("_id").alias(id_col),
        F.when(F.col("size").isNull(), F.col("_id")).otherwise(F.col("keep")).alias("keep_id"),
        F.coalesce("size", F.lit(1).cast("long")).alias("group_size"),
        (F.col("size").isNull() | (F.col("first") == F.col("_row"))).alias("kept"),
        F.lower(F.hex("_digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as in ``exact_groups``.

    Columns keep their names and order. Only rows that may have a copy are shuffled, and each
    task first reduces them to one row a text, so a group of any size is no burden.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    rows = docs.toDF(*names)
    key, text = names[docs.columns.index(id_col)], names[docs.columns.index(text_col)]
    digests = stored(with_digests(rows.select(text), text).select("_digest", "_h1", "_h2"), "text-digests")
    checked = with_digests(rows, text).withColumn("_repeated", possibly_repeated(digests))
    order = F.struct(-F.col("_chars"), F.isnull(key), key)
    copies = checked.where("_repeated").groupBy("_digest").agg(F.min_by(F.struct(*names), order).alias("row"))
    return checked.where("NOT _repeated").select(*names).unionByName(copies.select("row.*")).toDF(*docs.columns)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of another one, and which document of each group stays."""
    return exact_groups(table(spark, data_dir, "documents"))
