"""Toxicity by compression distance: which of two dictionaries makes a window of text shorter.

One zstandard dictionary holds what ordinary documents are made of, the other also what toxic
ones add to it. A toxic window is shorter with the second. Savings of a few letters drown in the
overhead of a compressed block, so texts are first written as eight-byte codes, one for every run
of four characters: text unknown to a dictionary then cannot be compressed at all, and each known
run saves its full length. The largest saving of a text's windows, put on a scale that is fitted to
labelled documents, is its score.

Dictionaries and scale are learned from a sample of labelled rows of a stated size; every window of
every text is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logferry.llm.language_id import fold
from logferry.llm.tables import stored, table
from logferry.llm.text import BETWEEN_WORDS, mix, raw, slices, words

#: Labelled rows to learn from, about, chosen by a hash of their text.
TRAINING_ROWS = 20_000
RUN = 4
WINDOW_WORDS = 24
TOXIC_WORDS, ORDINARY_WORDS = 3000, 100
#: A run of characters tells toxic text if it is this many times as frequent there, in at least so many documents.
TELLING_RATIO, TELLING_DOCUMENTS = 10, 8
TOXIC = 0.7


@dataclass
class Dictionaries:
    """Contents of the two dictionaries and the scale from the largest saving to a score."""

    ordinary: bytes
    toxic: bytes
    slope: float = 1.0
    offset: float = 0.0


def run_codes(chars: np.ndarray) -> np.ndarray:
    """A 64-bit code for the run of four characters that starts at each but the last three."""
    n = max(0, len(chars) - RUN + 1)
    codes = np.zeros(n, np.uint64)
    for step in range(RUN):
        codes = codes << np.uint64(16) ^ chars[step : step + n]
    return mix(codes * np.uint64(0x9E3779B97F4A7C15))


def characters(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.uint64)


def text_savings(texts: pa.Array, known: Dictionaries) -> np.ndarray:
    """The most bytes that the toxic dictionary saves over the ordinary one in a window of each text."""
    import zstandard

    def sizes(content: bytes, data: bytes, segments: bytes) -> np.ndarray:
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        compressor = zstandard.ZstdCompressor(level=1, dict_data=dictionary, write_content_size=False, write_dict_id=False)
        found = compressor.multi_compress_to_buffer(zstandard.BufferWithSegments(data, segments), threads=1)
        return np.fromiter(map(len, found), np.int64, len(found))

    distinct, index, starts = words(texts)
    most = np.zeros(len(texts))
    if not len(index):
        return most
    data, _ = raw(distinct.take(pa.array(index)))
    chars = np.concatenate([np.full(1, 32, np.uint64), characters(data)])
    ends = np.flatnonzero(chars == 32)  # of words; the first is the space before all
    counts = np.diff(starts)
    within = np.arange(len(index)) - np.repeat(starts[:-1], counts)
    first = np.flatnonzero(within % WINDOW_WORDS == 0)
    last = np.minimum(first + WINDOW_WORDS, np.repeat(starts[1:], counts)[first])
    begin, length = ends[first], np.maximum(ends[last] - ends[first] + 2 - RUN, 0)
    full = length > 0
    segments = np.stack([begin[full], length[full]], axis=1).astype(np.uint64) * np.uint64(8)
    if not full.any():
        return most
    codes, segments = run_codes(chars).tobytes(), segments.tobytes()
    saved = sizes(known.ordinary, codes, segments) - sizes(known.toxic, codes, segments)
    np.maximum.at(most, np.repeat(np.arange(len(texts)), counts)[first[full]], saved)
    return most


def runs_in(words_in_order: list[str], telling: set[str] | None) -> bytes:
    """Codes of the words, only where they have ``telling`` runs of characters if those are given."""
    out = []
    for word in words_in_order:
        codes = run_codes(characters(np.frombuffer(f" {word} ".encode(), np.uint8)))
        text = f" {word} "
        keep = [telling is None or text[i : i + RUN] in telling for i in range(len(codes))]
        out.append(codes[np.array(keep, bool)].tobytes())
    return b"".join(dict.fromkeys(out))


def learn(labelled: DataFrame, text_col: str, label_col: str, rows: int = TRAINING_ROWS) -> Dictionaries | None:
    """Dictionaries and scale from about ``rows`` rows; none if a label is missing from them."""
    labelled = labelled.select(F.col(text_col).alias("text"), F.col(label_col).alias("label")).where("text IS NOT NULL AND label IN (0, 1)")
    share = min(1.0, rows / max(1, labelled.count()))
    sample = stored(labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)).dropDuplicates(["text"]), "labelled-texts")
    if sample.select("label").distinct().count() < 2:
        return None
    by_word = sample.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), BETWEEN_WORDS))).alias("word")).where("word <> ''")
    toxic, ordinary = F.sum("label"), F.sum(1 - F.col("label"))
    by_word = stored(by_word.groupBy("word").agg(toxic.alias("toxic"), ordinary.alias("ordinary")), "word-labels")
    runs = by_word.withColumn("padded", F.concat(F.lit(" "), "word", F.lit(" ")))
    total = by_word.agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).first()
    ratio = TELLING_RATIO * total.toxic / max(1, total.ordinary)
    runs = runs.where(F.length("padded") >= RUN).select("toxic", "ordinary", F.explode(F.expr(f"transform(sequence(1, length(padded) - {RUN - 1}), i -> substring(padded, i, {RUN}))")).alias("run"))
    runs = runs.groupBy("run").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    telling = runs.where((F.col("toxic") >= TELLING_DOCUMENTS) & (F.col("toxic") > ratio * (F.col("ordinary") + 1)))
    telling = {r.run for r in telling.orderBy(F.desc("toxic"), "run").limit(10 * TOXIC_WORDS).collect()}
    of_toxic = by_word.where(F.col("toxic") > 0.4 * ratio * (F.col("ordinary") + 0.5)).orderBy(F.desc("toxic"), "word").limit(TOXIC_WORDS)
    common = runs_in([r.word for r in by_word.orderBy(F.desc("ordinary"), "word").limit(ORDINARY_WORDS).collect()], None)
    known = Dictionaries(common, runs_in([r.word for r in of_toxic.collect()], telling) + common)
    found = savings(sample, known, "text").select("label", "saving").toPandas()
    known.slope, known.offset = scale(found["saving"].to_numpy(float), found["label"].to_numpy(float))
    return known


def scale(savings_: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic regression of labels on savings by Newton's method, slightly held towards zero."""
    x = np.stack([savings_ / 10, np.ones(len(labels))], axis=1)
    weights = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - chance) - 0.01 * weights
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + 0.01 * np.eye(2)
        weights += np.linalg.solve(curve, slope)
    return float(weights[0] / 10), float(weights[1])


def savings(rows: DataFrame, known: Dictionaries, text_col: str) -> DataFrame:
    """``rows`` with ``saving``, the largest saving of a window of the text."""
    schema = StructType(rows.schema.fields + StructType.fromDDL("saving double").fields)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_col):
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(text_savings(part[text_col], known))], schema.names)

    return rows.mapInArrow(measure, schema)


def toxicity(rows: DataFrame, known: Dictionaries | None, text_col: str = "text") -> DataFrame:
    """``rows`` with ``score`` from 0 to 1 and ``predicted``, 1 from a score of 0.7.

    Null, empty and wordless texts have no window and score as a text without any saving. If
    nothing could be learned (``known`` is none) every text scores 0.
    """
    if known is None:
        return rows.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)})
    score = 1 / (1 + F.exp(-(F.col("saving") * known.slope + known.offset)))
    return savings(rows, known, text_col).withColumn("score", score).withColumn("predicted", (F.col("score") >= TOXIC).cast("int")).drop("saving")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from two thirds of the labelled ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").select("doc_id", "toxic").where(fold("doc_id", 3) != 1)
    known = learn(docs.join(labels, "doc_id"), "text", "toxic")
    scored = toxicity(docs.withColumn("held_out", fold("doc_id", 3) == 1), known)
    return scored.select("doc_id", "held_out", "score", "predicted")
