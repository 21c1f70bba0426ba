"""Near duplicates by DartMinHash: signatures of weighted word shingles, banded and verified.

A text is a set of five-word shingles weighted by how often they occur. Darts fall at random on
the plane of weight and rank above every shingle, at places that depend on the shingle alone,
about one on each unit of area. A text owns the darts below its weights; each dart belongs to
one of the signature's coordinates, and the one of lowest rank in each coordinate is the
signature's value there. Two texts agree in a coordinate with the probability of their weighted
Jaccard similarity. Ranks are searched only as far as every coordinate needs, so a long text
costs about one dart for each word and a short one a few for each coordinate.

Texts that agree in all coordinates of a band are candidates, and their similarity is computed
exactly. At a similarity of 0.8 a pair shares no band with a probability below 0.0001.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logferry.llm.linking import band_hashes, linked_classes
from logferry.llm.tables import stored, table
from logferry.llm.text import mix, shingles, slices, weighted

SIMILAR = 0.8
BANDS, BAND_COORDINATES = 24, 5
#: Darts on a unit of area are Poisson distributed with mean 1; chances of at most 0, 1, 2... darts.
DARTS = np.cumsum([np.exp(-1.0) / np.prod(np.arange(1.0, n + 1)) for n in range(12)])
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def throw(element: np.ndarray, weight_cell: np.ndarray, rank_cell: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Darts in unit cells of the plane above elements: the cell of each dart and 64 random bits."""
    cell = mix(element + mix(weight_cell.astype(np.uint64) * GOLDEN + rank_cell.astype(np.uint64) + np.uint64(1)))
    number = np.searchsorted(DARTS, (cell >> np.uint64(11)) / 2.0**53, side="right")
    owner = np.repeat(np.arange(len(cell)), number)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
    return owner, mix(cell[owner] + (nth + 1).astype(np.uint64) * GOLDEN)


def dart_signatures(elements: np.ndarray, weights: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` 32-bit values for each weighted set; a set without weight gives zeros.

    ``elements`` and ``weights`` (whole numbers) of set i are those from ``bounds[i]`` to
    ``bounds[i + 1]``.
    """
    n = len(bounds) - 1
    total = np.concatenate([[0], np.cumsum(weights)])[bounds]
    mass = np.diff(total)
    unit = np.repeat(np.arange(len(elements)), weights)  # one entry for each unit of weight
    weight_cell = np.arange(len(unit)) - np.repeat(np.cumsum(weights) - weights, weights)
    none = np.iinfo(np.uint64).max
    lowest = np.full((n, size), none, np.uint64)
    searched = np.zeros(n, np.int64)
    wanted = np.ceil(size * (np.log(size) + 3) / np.maximum(mass, 1)).astype(np.int64)
    open_sets = np.flatnonzero(mass)
    while len(open_sets):
        # Each unit of weight of the sets with open coordinates meets the next ``wanted`` rank cells.
        owner = np.repeat(open_sets, mass[open_sets])
        units = np.arange(len(owner)) + np.repeat(total[open_sets] - np.concatenate([[0], np.cumsum(mass[open_sets])[:-1]]), mass[open_sets])
        repeat = wanted[owner]
        rank = np.arange(repeat.sum()) - np.repeat(np.cumsum(repeat) - repeat, repeat)
        owner, units = np.repeat(owner, repeat), np.repeat(units, repeat)
        rank += searched[owner]
        cell, bits = throw(elements[unit[units]], weight_cell[units], rank)
        coordinate = (bits & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)
        order = rank[cell].astype(np.uint64) << np.uint64(48) | (bits >> np.uint64(48)) << np.uint64(32)
        value = order | mix(bits) >> np.uint64(32)
        np.minimum.at(lowest.reshape(-1), owner[cell] * size + coordinate.astype(np.int64), value)
        searched[open_sets] += wanted[open_sets]
        open_sets = open_sets[(lowest[open_sets] == none).any(axis=1)]
    return np.where(lowest == none, 0, lowest).astype(np.uint32)


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``row``, ``unnamed``, ``content`` (equal for texts of the same shingles) and ``bands`` of each text."""
    for part in slices(batches, "text"):
        ordered, starts = shingles(part["text"])
        elements, weights, bounds = weighted(ordered, starts)
        signatures = dart_signatures(elements, weights, bounds, BANDS * BAND_COORDINATES)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(ordered ^ GOLDEN), dtype=np.uint64)])
        content = (sums[starts[1:]] - sums[starts[:-1]]).view(np.int64)
        bands = band_hashes(signatures, BANDS, mix)
        yield pa.RecordBatch.from_arrays([part["row"], part["unnamed"], pa.array(content), bands], ["row", "unnamed", "content", "bands"])


def near_classes(rows: DataFrame) -> DataFrame:
    """``row``, ``unnamed`` and ``class``, the smallest row linked to it, for ``numbered`` rows."""
    sketches = stored(rows.mapInArrow(sketch, "row long, unnamed boolean, content long, bands array<long>"), "text-sketches")
    # Texts of the same shingles take part as one.
    same = stored(sketches.groupBy("content").agg(F.min(F.struct("row", "bands")).alias("one")).select("content", "one.*"), "contents")
    classes = linked_classes(same, rows, shingles, SIMILAR)
    placed = same.join(classes.withColumnRenamed("node", "row"), "row", "left").select("content", F.coalesce("component", "row").alias("class"))
    return sketches.select("row", "unnamed", "content").join(stored(placed, "content-classes"), "content").select("row", "unnamed", "class")


def row_number(id_col: str, text_col: str) -> Column:
    """The id of a row, or for a null id a number above 2^62 made from the text."""
    own = F.lit(1 << 62) + F.xxhash64(text_col).bitwiseAND(F.lit((1 << 62) - 1))
    return F.coalesce(F.col(id_col).cast("long"), own)


def numbered(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``row``, ``text`` and ``unnamed``, whether the id is null: ids themselves may be of any size."""
    return docs.select(row_number(id_col, text_col).alias("row"), F.isnull(id_col).alias("unnamed"), F.col(text_col).alias("text"))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``class_id``, ``class_size`` and ``kept`` of every row.

    A class is all documents joined by chains of near duplicates; its id is its smallest
    document id, which is the one kept. Texts without a word are equal to each other. Rows that
    share an id count as one document with several texts. Rows with a null id take part under a
    number above 2^62 made from their text, which is their class id if it is the smallest.
    """
    classes = stored(near_classes(numbered(docs, id_col, text_col)), "near-classes")
    sizes = stored(classes.groupBy("class").agg(F.count("*").alias("size")), "class-sizes")
    return classes.join(sizes, "class").select(
        F.when(~F.col("unnamed"), F.col("row")).alias(id_col),
        F.col("class").alias("class_id"),
        F.col("size").alias("class_size"),
        (F.col("row") == F.col("class")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the first document of each class of near duplicates.

    Rows that repeat both id and text of a kept document stay with it; drop exact copies first.
    """
    rows = numbered(docs, id_col, text_col)
    dropped = stored(near_classes(rows).where("row <> class").select("row").distinct(), "near-copies")
    names = [f"c{i}" for i in range(len(docs.columns))]
    plain = docs.toDF(*names)
    row = row_number(names[docs.columns.index(id_col)], names[docs.columns.index(text_col)])
    return plain.withColumn("row", row).join(dropped, "row", "left_anti").select(*names).toDF(*docs.columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicate_classes(table(spark, data_dir, "documents"))
