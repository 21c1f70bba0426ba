"""Language of texts that may mix several: word scores joined by Viterbi into spans.

The script of a word, found by code point ranges, narrows the languages it can be in. Within
them a word scores by its character trigrams. The best path through a text's words, where each
change of language costs a penalty, labels every word; runs of one label are spans. A text's
language is the one with most letters in its spans.

The model is a table of log probabilities for hashed trigrams, one column for each language. It is
learned from a sample of labelled rows of a stated size; everything else reads all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logferry.llm.tables import table
from logferry.llm.text import mix, raw, slices, words

UNDETERMINED = "und"
#: Labelled rows to learn from, about, chosen by a hash of their text.
TRAINING_ROWS = 20_000
BUCKETS = 1 << 16
SWITCH_PENALTY = 12.0
#: First code points of script ranges in ascending order, with the script each begins.
SCRIPT_STARTS = {
    0x0000: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0900: "Devanagari",
    0x0980: "Other Indic",
    0x0E00: "Thai",
    0x0E80: "Other Asian",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "Other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "Other",
    0x3040: "Kana",
    0x3100: "Han",
    0xAC00: "Hangul",
    0xD7B0: "Other",
    0xF900: "Han",
    0xFB00: "Other",
    0x20000: "Han",
}
SCRIPTS = sorted(set(SCRIPT_STARTS.values()))
RANGES = np.array(list(SCRIPT_STARTS))
RANGE_SCRIPT = np.array([SCRIPTS.index(x) for x in SCRIPT_STARTS.values()])


@dataclass
class LanguageModel:
    """Learned labels, the log probability of each trigram bucket in each of them, and the
    languages that each script may be in."""

    labels: list[str]
    scores: np.ndarray  # buckets x languages
    allowed: np.ndarray  # scripts x languages


def trigrams(distinct: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For words that end in a space: trigram buckets, where each word's start, and its letters'
    script (-1 without a letter)."""
    data, offsets = raw(distinct)
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.uint64)
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    before = np.roll(chars, 1)
    if len(chars):
        before[0] = 32  # the first word starts after a space, as every other one does
    after = np.roll(chars, -1)
    after[starts[1:] - 1] = 0
    buckets = (mix(before << np.uint64(42) | chars << np.uint64(21) | after) % np.uint64(BUCKETS)).astype(np.int64)
    script = np.full(len(distinct), -1)
    first = chars[starts[:-1]] if len(distinct) else chars
    letter = (first >= 97) & (first <= 122)
    script[letter] = SCRIPTS.index("Latin")
    for i in np.flatnonzero(~letter):
        found = next((ord(c) for c in distinct[int(i)].as_py() if c.isalpha()), None)
        if found is not None:
            script[i] = RANGE_SCRIPT[np.searchsorted(RANGES, found, side="right") - 1]
    return buckets, starts, script


def learn(labelled: DataFrame, text_col: str, lang_col: str, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Count trigrams by language over about ``rows`` rows with a text and a label."""
    labelled = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang IS NOT NULL")
    share = min(1.0, rows / max(1, labelled.count()))
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for part in slices(batches, "text"):
            distinct, codes, starts = words(part["text"])
            buckets, at, script = trigrams(distinct)
            for lang in pc.unique(part["lang"]).to_pylist():
                own = np.repeat(np.array(part["lang"].to_pylist()) == lang, np.diff(starts))
                times = np.bincount(codes[own], minlength=len(distinct))
                times[script < 0] = 0
                total = counts.setdefault(lang, np.zeros(BUCKETS + len(SCRIPTS)))
                total[:BUCKETS] += np.bincount(buckets, np.repeat(times, np.diff(at)), BUCKETS)
                total[BUCKETS:] += np.bincount(script[script >= 0], times[script >= 0], len(SCRIPTS))
        for lang, total in counts.items():
            slots = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slots), pa.string()), pa.array(slots), pa.array(total[slots])], ["lang", "slot", "n"])

    found = sample.mapInArrow(count, "lang string, slot long, n double").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    labels = sorted(found["lang"].unique())
    counts = np.zeros((BUCKETS + len(SCRIPTS), len(labels)))
    counts[found["slot"], np.searchsorted(labels, found["lang"])] = found["n"]
    grams, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    allowed = scripts > 0.01 * scripts.sum(axis=0)
    allowed[~allowed.any(axis=1)] = True
    return LanguageModel(labels, np.log(grams / grams.sum(axis=0)).astype(np.float32), allowed)


def word_scores(model: LanguageModel, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The score of each word in each language, and whether it has a letter."""
    buckets, starts, script = trigrams(distinct)
    scores = np.add.reduceat(model.scores[buckets], starts[:-1], axis=0) if len(distinct) else model.scores[:0]
    scores = scores - scores.max(axis=1, keepdims=True)
    scores[script < 0] = 0
    return np.where(model.allowed[script] | (script < 0)[:, None], scores, scores - 50).astype(np.float32), script >= 0


def best_paths(scores: np.ndarray, starts: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language of every word on the best path of its text.

    ``scores`` has a row for each word; text i owns those from ``starts[i]`` to ``starts[i + 1]``.
    All texts take a step at once, longest first, so those that have ended drop off the end.
    """
    lengths = np.diff(starts)
    order = np.argsort(-lengths, kind="stable")
    first, lengths = starts[:-1][order], lengths[order]
    active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0] if len(lengths) else 0), side="right")
    came = np.empty(scores.shape, np.uint8)
    total = np.zeros((len(lengths), scores.shape[1]), np.float32)
    for step, n in enumerate(active):
        now = total[:n]
        best = now.argmax(axis=1)
        switched = now[np.arange(n), best] - penalty
        stay = now >= switched[:, None]
        at = first[:n] + step
        came[at] = np.where(stay, np.arange(scores.shape[1]), best[:, None])
        total[:n] = np.where(stay, now, switched[:, None]) + scores[at]
    label = total.argmax(axis=1)
    path = np.zeros(len(scores), np.uint8)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = first[:n] + step
        path[at] = label[:n]
        label[:n] = came[at, label[:n]]
    return path


def detect(rows: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``rows`` with ``lang_pred``, ``score``, ``certainty`` and ``spans``.

    ``score`` is the share of letter-bearing text in spans of ``lang_pred``, lowered by how close
    another language came. ``certainty`` is the mean chance, by letters, that a span is in its language,
    whichever that is. ``spans`` lists language, first word and number of words. A text that
    is null or has no letter is ``und`` with score and certainty 0 and no spans; so is any text if nothing was
    learned. Equal sums go to the first label by name.
    """
    schema = StructType(rows.schema.fields + StructType.fromDDL("lang_pred string, score double, certainty double, spans array<struct<lang: string, start: int, words: int>>").fields)
    column = rows.columns.index(text_col)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = len(model.labels)
        for part in slices(batches, text_col):
            n = part.num_rows
            distinct, codes, starts = words(part.column(column))
            scores, lettered = word_scores(model, distinct) if kinds else (np.zeros((len(distinct), 1), np.float32), np.zeros(len(distinct), bool))
            path = best_paths(scores[codes], starts)
            owner = np.repeat(np.arange(n), np.diff(starts))
            sizes = pc.utf8_length(distinct).to_numpy().astype(np.int64) - 1
            letters = (sizes * lettered)[codes]
            weight = np.bincount(owner * max(kinds, 1) + path, letters, n * max(kinds, 1)).reshape(n, -1)
            best, found = weight.argmax(axis=1), weight.sum(axis=1)
            # The mean margin of a word over the next language tells sure texts from doubtful ones.
            sums = np.stack([np.bincount(owner, scores[codes, k], n) for k in range(scores.shape[1])], axis=1)
            margin = np.sort(sums, axis=1)[:, -1] - (np.sort(sums, axis=1)[:, -2] if kinds > 1 else 0)
            score = np.where(found > 0, weight.max(axis=1) / np.maximum(found, 1), 0) / (1 + np.exp(-np.clip(margin, 0, 50)))
            certainty = np.zeros(n)
            if len(path):
                at = np.flatnonzero(changes(path, starts))
                each = np.add.reduceat(scores[codes].astype(np.float64), at, axis=0)
                own = each[np.arange(len(at)), path[at]]
                chance = 1 / np.exp(np.clip(each - own[:, None], -700, 700)).sum(axis=1)
                certainty = np.bincount(owner[at], chance * np.add.reduceat(letters, at), n) / np.maximum(found, 1)
            names = pa.array([*model.labels, UNDETERMINED], pa.string())
            predicted = names.take(pa.array(np.where(found > 0, best, kinds)))
            yield pa.RecordBatch.from_arrays([*part.columns, predicted, pa.array(score), pa.array(certainty), spans(path, starts, names, found > 0)], schema.names)

    return rows.mapInArrow(label, schema)


def changes(path: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether each word begins a text or has another language than the one before."""
    new = np.ones(len(path), bool)
    new[1:] = path[1:] != path[:-1]
    new[starts[:-1][np.diff(starts) > 0]] = True
    return new


def spans(path: np.ndarray, starts: np.ndarray, names: pa.Array, known: np.ndarray) -> pa.Array:
    """Runs of one language within each text that is ``known``."""
    new = changes(path, starts)
    new &= np.repeat(known, np.diff(starts))
    at = np.flatnonzero(new)
    owner = np.searchsorted(starts, at, side="right") - 1
    end = np.minimum(np.concatenate([at[1:], [len(path)]]) if len(at) else at, starts[owner + 1])
    fields = [names.take(pa.array(path[at])), pa.array(at - starts[owner], pa.int32()), pa.array(end - at, pa.int32())]
    offsets = np.concatenate([[0], np.cumsum(new)])[starts].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, ["lang", "start", "words"]))


def fold(id_col: str, folds: int):
    """The part of the data a row belongs to, by its id."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    model = learn(docs.where(fold("doc_id", 5) != 0), "text", "lang")
    rows = detect(docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "text"), model)
    return rows.select("doc_id", "held_out", "lang_pred", "score")


def keep_known_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", least: float = 0.4) -> DataFrame:
    """``docs`` without texts in no certain language: those ``und`` or of a certainty below ``least``.

    A text in several languages stays if each of them is sure.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    plain = docs.toDF(*names)
    id_name, text, lang = (names[docs.columns.index(c)] for c in (id_col, text_col, lang_col))
    model = learn(plain.where(fold(id_name, 5) != 0), text, lang)
    kept = detect(plain, model, text).where((F.col("lang_pred") != UNDETERMINED) & (F.col("certainty") >= least))
    return kept.select(*names).toDF(*docs.columns)
