"""Fuzzy line deduplication: one line stays of all lines that are nearly the same.

Each distinct line gets a MinHash signature of its eight-character shingles: every shingle falls
into one bin by its hash and the smallest of each bin is kept; an empty bin borrows from another
bin that the bin's number alone chooses, so equal sets borrow alike. Lines that agree in a band
of the signature are compared exactly, and linked lines form components by a distributed
union-find. At a similarity of 0.8 a pair shares no band with a probability below 0.001.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from logferry.llm.linking import POSITIVE, band_hashes, linked_classes
from logferry.llm.tables import stored, table
from logferry.llm.text import mix, raw, slices

SIMILAR = 0.8
SHINGLE_CHARS = 8
BANDS, BAND_BINS = 14, 4
RADIX = 0x100000001B3


def normal(line):
    """What counts when lines are compared: the text without case and outer spaces."""
    return F.lower(F.trim(line))


def character_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of eight characters, sorted within each text, and where each text starts.

    A shorter text is one shingle.
    """
    data, offsets = raw(texts)
    counted = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    starts = counted[offsets]
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.diff(starts)
    left = np.repeat(starts[1:], lengths) - np.arange(len(chars))  # characters to the end of the text
    rolled, width = np.concatenate([chars, np.zeros(SHINGLE_CHARS, np.uint64)]), 1
    while width < SHINGLE_CHARS:  # runs of twice the width, from two neighbouring ones
        rolled = rolled[:-width] * np.uint64(pow(RADIX, width, 1 << 64)) + rolled[width:]
        width *= 2
    for text in np.flatnonzero((lengths > 0) & (lengths < SHINGLE_CHARS)).tolist():
        run = 0
        for char in chars[starts[text] : starts[text + 1]].tolist() + [0] * int(SHINGLE_CHARS - lengths[text]):
            run = (run * RADIX + char) & 0xFFFFFFFFFFFFFFFF
        rolled[starts[text]] = run
    rolled = rolled[: len(chars)]
    keep = left >= SHINGLE_CHARS
    keep[starts[:-1][lengths > 0]] = True
    out = mix(rolled[keep])
    bounds = np.concatenate([[0], np.cumsum(keep)])[starts]
    return out, bounds


def sorted_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    out, bounds = character_shingles(texts)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        out[a:b].sort()
    return out, bounds


def bin_signatures(shingles: np.ndarray, bounds: np.ndarray, bins: int) -> np.ndarray:
    """The smallest shingle of each bin, one row for each set; all sets have a shingle."""
    none = np.iinfo(np.uint64).max
    lowest = np.full((len(bounds) - 1) * bins, none, np.uint64)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    place = ((shingles & np.uint64(0xFFFFFFFF)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    np.minimum.at(lowest, owner * bins + place, shingles)
    lowest = lowest.reshape(-1, bins)
    full = lowest != none
    out, attempt = lowest.copy(), 0
    row, gap = np.nonzero(~full)
    while len(row):
        attempt += 1
        lenders = (mix(np.arange(bins, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(attempt)) % np.uint64(bins)).astype(np.int64)
        lender = lenders[gap]
        lends = full[row, lender]
        out[row[lends], gap[lends]] = lowest[row[lends], lender[lends]]
        row, gap = row[~lends], gap[~lends]
    return out


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc``, ``line``, ``row`` and, at the first of equal lines of a slice, ``bands``."""
    for part in slices(batches, "text", max_bytes=1 << 18, max_rows=1 << 16):
        _, first = np.unique(part["row"].to_numpy(), return_index=True)
        bands = band_hashes(bin_signatures(*character_shingles(part["text"].take(pa.array(first))), BANDS * BAND_BINS), BANDS, mix)
        at = np.full(part.num_rows, -1)
        at[first] = np.arange(len(first))
        bands = bands.take(pa.array(at, mask=at < 0))
        yield pa.RecordBatch.from_arrays([part["doc"], part["line"], part["row"], bands], ["doc", "line", "row", "bands"])


def lines_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every line that holds more than spaces: ``doc``, ``line`` (its place), ``text`` and ``row``,
    a number that equal lines share."""
    lines = docs.select(F.col(id_col).alias("doc"), F.posexplode(F.split(text_col, "\n")).alias("line", "text"))
    lines = lines.withColumn("text", normal(F.col("text"))).where("text <> ''")
    return lines.withColumn("row", F.xxhash64("text").bitwiseAND(F.lit(POSITIVE)))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc`` and ``line`` (from 0) of every line to drop: all of a component but its first one,
    by document id (null first) and place."""
    lines = lines_of(docs, id_col, text_col)
    bands = StructField("bands", ArrayType(LongType()))
    schema = StructType([*lines.select("doc", "line", "row").schema.fields, bands])
    found = stored(lines.mapInArrow(sketch, schema), "line-sketches")
    classes = linked_classes(found.where("bands IS NOT NULL"), lines.select("row", "text"), sorted_shingles, SIMILAR)
    places = found.select("doc", "line", "row").join(classes.withColumnRenamed("node", "row"), "row", "left")
    places = stored(places.select("doc", "line", F.coalesce("component", "row").alias("class")), "line-classes")
    groups = places.groupBy("class").agg(F.min(F.struct("doc", "line")).alias("first"), F.count("*").alias("size")).where("size > 1")
    return places.join(stored(groups, "line-groups"), "class").where(~F.struct("doc", "line").eqNullSafe(F.col("first"))).select("doc", "line")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``text_col`` without repeated lines, ``n_lines`` and ``n_dropped`` of every row.

    Blank lines stay. Null stays null and has no lines; a text whose lines are all dropped is
    empty. Rows that share an id lose the
    lines found in any of them; rows with a null id keep all lines.
    """
    dropped = repeated_lines(docs, id_col, text_col).groupBy("doc").agg(F.collect_set("line").alias("dropped"))
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    kind = rows.schema["doc"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts, counts, gone = [], [], pc.fill_null(pc.list_value_length(part["dropped"]), 0)
            for text, drop in zip(part["text"].to_pylist(), part["dropped"].to_pylist()):
                lines = [] if text is None else text.split("\n")
                counts.append(len(lines))
                if drop and text is not None:
                    drop = set(drop)
                    text = "\n".join(x for i, x in enumerate(lines) if i not in drop)
                texts.append(text)
            yield pa.RecordBatch.from_arrays(
                [part["doc"], pa.array(texts, pa.string()), pa.array(counts, pa.int64()), gone.cast(pa.int64())], ["doc", "text", "n_lines", "n_dropped"]
            )

    # The list of dropped lines grows with the corpus, so it is never sent to every task.
    joined = rows.join(stored(dropped, "dropped-lines").hint("merge"), "doc", "left")
    schema = StructType([kind, *StructType.fromDDL("text string, n_lines long, n_dropped long").fields])
    return joined.select("doc", "text", "dropped").mapInArrow(cut, schema).toDF(id_col, text_col, "n_lines", "n_dropped")


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier line of the corpus."""
    return drop_repeated_lines(table(spark, data_dir, "documents"))
