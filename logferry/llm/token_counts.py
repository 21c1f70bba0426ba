"""Token counts of a SentencePiece BPE model without encoding whole documents.

No piece of such a model reaches from a word into the space after it, so a text falls into
pre-tokens (a word with the spaces before it, or a line break) whose pieces are independent.
Each slice of documents is reduced to its distinct pre-tokens; pieces are counted once for each
and joined back by their index to the documents' pre-tokens, whose counts are summed. No list
of ids is kept for any document and nothing is shuffled.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logferry.llm.tables import table
from logferry.llm.text import pieces, raw, slices

CONTEXT_TOKENS = 4096
SPACE, LINE_BREAK, LAST_OF_SPACE_MARK = 32, 10, 0x81


def plain_model(path: str) -> bytes:
    """The model without its habit of putting a space before each text, as texts come in parts."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(Path(path).read_bytes())
    if model.normalizer_spec.name != "identity" or model.normalizer_spec.remove_extra_whitespaces:
        raise ValueError("the model rewrites texts before cutting them; its pre-tokens are unknown")
    if any(re.search(r"[^▁]▁|\n", p.piece) for p in model.pieces):
        raise ValueError("a piece of the model crosses the start of a word")
    model.normalizer_spec.add_dummy_prefix = False
    return model.SerializeToString()


def pre_tokens(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Pre-tokens of each text, as the model sees it with a space in front, and where each starts."""
    data, offsets = raw(pc.binary_join_element_wise("", pc.fill_null(texts, ""), " "))
    cut = np.zeros(len(data) + 1, bool)
    before, here = data[:-1], data[1:]
    cut[1:-1] = (here == SPACE) & (before != SPACE) & (before != LAST_OF_SPACE_MARK)
    cut[1:-1] |= (here == LINE_BREAK) | (before == LINE_BREAK)
    cut[offsets] = True
    at = np.flatnonzero(cut)
    return pieces(data, at), np.searchsorted(at, offsets[:-1])


def token_counts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row.

    Null and empty texts have 0 bytes and 0 tokens; repeated rows are counted each; a null id
    stays null. A text of any length is counted whole.
    """
    model = plain_model(model_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        for part in slices(batches, "text", max_rows=1 << 20):
            n_bytes = pc.fill_null(pc.binary_length(part["text"]), 0).cast(pa.int64())
            found, starts = pre_tokens(part["text"])
            each = np.fromiter(map(len, processor.encode(found.dictionary.to_pylist(), num_threads=1)), np.int64, len(found.dictionary))
            total = np.add.reduceat(each[found.indices.to_numpy()], starts)
            total[n_bytes.to_numpy() == 0] = 0
            yield pa.RecordBatch.from_arrays([part["id"], n_bytes, pa.array(total)], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it is longer than a context of 4096 tokens.

    The model defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = token_counts(table(spark, data_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
