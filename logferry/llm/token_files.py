"""Token ids of documents in Arrow files whose rows all have the same length.

Documents are ordered by id over the whole table, and each range of ids becomes one shard: an
Arrow file of sequences and one that says where its documents lie. The ids of a shard's documents
follow each other without gaps, cut into rows of ``sequence_length`` ids (fixed-size lists) with a
mask that is false only behind the last document. All batches but the last hold the same number of
rows, so the place of any token is known without a search, and a memory-mapped file gives its ids
and masks without copying them.
"""

from __future__ import annotations

import json
import os
import uuid
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logferry.files import open_path, qualified
from logferry.llm.tables import stored, table
from logferry.llm.text import slices, spaced_words
from logferry.workspace import run_dir

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 64
KNOWN_IDS = 8_000_000
SHARD = "shard int, tokens string, documents string, n_documents long, n_tokens long"
MARK = "\x01"


class Encoder:
    """Ids of whole texts, encoded once for each distinct word.

    The tokenizer must cut texts at white space and drop it, so that a word has the same ids
    wherever it stands. Known words are forgotten when their ids outgrow ``KNOWN_IDS``.
    """

    def __init__(self, model: str, end_id: int):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        self.tokenizer, self.end_id = Tokenizer.from_str(model), end_id
        (self.mark,) = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids, self.bounds = {None: 0}, array("I", [self.end_id]), array("q", [0, 1])

    def _learn(self, words: list[str]) -> None:
        """Encode words many at a time, with a mark between them that none of them holds."""
        together = [w for w in words if MARK not in w]
        groups = [f" {MARK} ".join([*together[i : i + 500], ""]) for i in range(0, len(together), 500)]
        found = self.tokenizer.encode_batch_fast(groups, add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, np.uint32), *(np.array(x.ids, np.uint32) for x in found)])
        marks = ids == self.mark
        self._add(together, ids[~marks], np.flatnonzero(marks) - np.arange(len(together)))
        for word in set(words).difference(together):
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            self._add([word], np.array(ids, np.uint32), np.array([len(ids)]))

    def _add(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.bounds.frombytes((ends + len(self.ids)).astype(np.int64).tobytes())
        self.ids.frombytes(ids.astype(np.uint32).tobytes())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by the end id, and where each text's ids start."""
        words, starts = spaced_words(texts)
        distinct = words.dictionary.to_pylist()
        if len(self.ids) > KNOWN_IDS:
            self._forget()
        self._learn([w for w in distinct if w not in self.known])
        places = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        # The end of a text counts as one more word behind its last; it is the first known one.
        places = np.insert(places, starts[1:], 0)
        bounds = np.array(self.bounds)
        lengths = np.diff(bounds)[places]
        total = np.concatenate([[0], np.cumsum(lengths)])
        picked = np.repeat(bounds[places] - total[:-1], lengths) + np.arange(total[-1])
        return np.array(self.ids)[picked], total[starts + np.arange(len(starts))]


class SequenceWriter:
    """Writes a stream of ids as rows of equal length; keeps less than one batch in memory."""

    def __init__(self, sink, id_type: pa.DataType, length: int):
        self.length, self.id_type, self.pending, self.waiting = length, id_type, [], 0
        self.schema = pa.schema([("ids", pa.list_(id_type, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.out = pa.ipc.new_file(sink, self.schema)

    def write(self, ids: np.ndarray) -> None:
        self.pending.append(ids)
        self.waiting += len(ids)
        size = self.length * SEQUENCES_PER_BATCH
        if self.waiting >= size:
            ready = np.concatenate(self.pending)
            whole = len(ready) // size * size
            for start in range(0, whole, size):
                self._batch(ready[start : start + size], size)
            self.pending, self.waiting = [ready[whole:]], len(ready) - whole

    def _batch(self, ids: np.ndarray, size: int) -> None:
        padded = np.zeros(size, self.id_type.to_pandas_dtype())
        padded[: len(ids)] = ids
        mask = np.arange(size) < len(ids)
        rows = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (padded, mask)]
        self.out.write_batch(pa.RecordBatch.from_arrays(rows, schema=self.schema))

    def close(self) -> None:
        if self.waiting:
            self._batch(np.concatenate(self.pending), -(-self.waiting // self.length) * self.length)
        self.out.close()


class TokenFile:
    """Random access to the sequences and tokens of one shard, without reading the rest of it."""

    def __init__(self, path: str):
        files, name = open_path(path)
        self.file = pa.ipc.open_file(files.open_input_file(name))
        self.length = self.file.schema.field("ids").type.list_size

    def sequence(self, number: int) -> tuple[pa.Array, pa.Array]:
        """Ids and mask of one row; views of the file's memory when it is a local file."""
        batch, row = divmod(number, SEQUENCES_PER_BATCH)
        rows = self.file.get_batch(batch)
        return tuple(rows.column(c).flatten().slice(row * self.length, self.length) for c in ("ids", "mask"))

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop`` of the shard."""
        size, found = self.length * SEQUENCES_PER_BATCH, []
        for batch in range(start // size, -(-stop // size)):
            ids = self.file.get_batch(batch).column("ids").flatten().to_numpy()
            found.append(ids[max(0, start - batch * size) : stop - batch * size])
        return found[0] if len(found) == 1 else np.concatenate([np.zeros(0, np.uint32), *found])


def write_token_files(
    docs: DataFrame, tokenizer_path: str, folder: str, *, end_id: int,
    sequence_length: int = SEQUENCE_LENGTH, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Write the ids of all documents below ``folder`` in ascending order of ``id_col``.

    Returns the shards: ``shard`` (their order), the files ``tokens`` and ``documents``, and what
    they hold. A null or empty text has just the end id. A null id comes first; rows that share an
    id are all written, in the order of a hash of their texts. No text is cut short. An empty
    table has no shards. Files of a task that was lost or ran twice stay unlisted.
    """
    spark = docs.sparkSession
    folder, model = qualified(spark, folder), Path(tokenizer_path).read_text()
    size = max(json.loads(model)["model"]["vocab"].values()) + 1
    added = [x["id"] for x in json.loads(model).get("added_tokens", [])]
    id_type = pa.uint16() if max(size, end_id + 1, *(x + 1 for x in added)) <= 1 << 16 else pa.uint32()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out, n_documents, n_tokens = None, None, 0, 0
        name = f"{folder}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        for part in slices(batches, "text", max_bytes=4 << 20, max_rows=1 << 20):
            if out is None:
                encoder = Encoder(model, end_id)
                files, path = open_path(name)
                files.create_dir(path.rsplit("/", 1)[0], recursive=True)
                sinks = [files.open_output_stream(f"{path}.{kind}.arrow") for kind in ("tokens", "documents")]
                out = SequenceWriter(sinks[0], id_type, sequence_length)
                placed = pa.schema([("id", part.schema.field("id").type), ("start", pa.int64()), ("n_tokens", pa.int64())])
                index = pa.ipc.new_file(sinks[1], placed)
            ids, starts = encoder.encode(part["text"])
            out.write(ids)
            places = [part["id"], pa.array(n_tokens + starts[:-1]), pa.array(np.diff(starts))]
            index.write_batch(pa.RecordBatch.from_arrays(places, schema=placed))
            n_documents, n_tokens = n_documents + part.num_rows, n_tokens + len(ids)
        if out is not None:
            for file in (out, index, *sinks):
                file.close()
            row = [[TaskContext.get().partitionId()], [f"{name}.tokens.arrow"], [f"{name}.documents.arrow"], [n_documents], [n_tokens]]
            kinds = [pa.int32(), pa.string(), pa.string(), pa.int64(), pa.int64()]
            names = ["shard", "tokens", "documents", "n_documents", "n_tokens"]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(row, kinds)], names=names)

    # Rows with the same id, or even the same text, are still spread over several shards.
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.select("*", F.xxhash64("text").alias("tie"), F.monotonically_increasing_id().alias("row"))
    ordered = rows.repartitionByRange("id", "tie", "row").sortWithinPartitions("id", "tie", "row")
    return stored(ordered.select("id", "text").mapInArrow(write, SHARD), "token-shards")


def read_documents(shards: DataFrame, id_type: str = "long", id_col: str = "doc_id") -> DataFrame:
    """Every document of the files: ``id_col``, ``start`` (the ids of all documents before it),
    ``n_tokens`` and ``ids``, its ids as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                tokens = TokenFile(shard["tokens"])
                files, path = open_path(shard["documents"])
                index = pa.ipc.open_file(files.open_input_file(path))
                for part in map(index.get_batch, range(index.num_record_batches)):
                    starts, counts = part["start"].to_numpy(), part["n_tokens"].to_numpy()
                    ids = tokens.tokens(int(starts[0]), int(starts[-1] + counts[-1])).astype("<u4")
                    at = np.concatenate([starts - starts[0], [len(ids)]]) * 4
                    held = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(at), pa.py_buffer(ids)])
                    first = pa.array(starts + shard["before"])
                    yield pa.RecordBatch.from_arrays([part["id"], first, part["n_tokens"], held.cast(pa.binary())], ["id", "start", "n_tokens", "ids"])

    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    placed = shards.withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    spread = placed.repartition(F.col("shard"))
    return spread.mapInArrow(read, f"id {id_type}, start long, n_tokens long, ids binary").withColumnRenamed("id", id_col)


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None, end_id: int = 1) -> DataFrame:
    """The ids of every document, written to files and read back: where they start, how many there
    are and their checksum. The tokenizer defaults to ``word_bpe_49k.json`` in TOKENIZER_DIR."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = table(spark, data_dir, "documents")
    shards = write_token_files(docs, path, run_dir(spark, "token-files"), end_id=end_id)
    found = read_documents(shards, docs.schema["doc_id"].dataType.simpleString())
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
