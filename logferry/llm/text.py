"""Columnar text helpers for Arrow batches: bounded slices, words, hashes, shingles.

Words are cut and encoded for a whole slice at once, so the Python cost of an operator is
per distinct word, not per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Everything between words: runs of characters that are no letter, mark or number.
BETWEEN_WORDS = r"[^\pL\pM\pN]+"
SHINGLE_WORDS = 5
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 1 << 20, max_rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of bounded text size; a longer single text is a slice of its own."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            stop = min(stop, start + max_rows)
            yield batch.slice(start, stop - start)
            start = stop
        pa.default_memory_pool().release_unused()


def raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and where each text starts (one offset more than
    texts); null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def pieces(data: np.ndarray, offsets: np.ndarray) -> pa.DictionaryArray:
    """The pieces of ``data`` between neighbouring offsets, dictionary encoded."""
    array = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))
    )
    return array.dictionary_encode()


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Lower-case words of every text: the distinct words (each with a space after it), the
    index of each word in order, and where each text starts among them."""
    clean = pc.utf8_trim(pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), BETWEEN_WORDS, " "), " ")
    data, offsets = raw(pc.binary_join_element_wise(clean, "", " "))
    ends = np.flatnonzero(data == 32) + 1
    starts = np.concatenate([[0], ends])
    real = np.diff(starts) > 1
    encoded = pieces(data, starts)
    codes = encoded.indices.to_numpy()[real]
    before = np.concatenate([[0], np.cumsum(real)])
    return encoded.dictionary, codes, before[np.searchsorted(ends, offsets, side="right")]


def spaced_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words between ASCII white space of all texts, and where each text starts among them."""
    data, offsets = raw(texts)
    solid = ~IS_SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    texts_at = offsets[:-1][np.diff(offsets) > 0]
    begins[texts_at] = solid[texts_at]
    at = np.flatnonzero(begins)
    count = np.concatenate([[0], np.cumsum(solid)])
    return pieces(data[solid], np.concatenate([count[at], count[-1:]])), np.searchsorted(at, offsets)


def hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string that is the same on every machine."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings.to_pylist()), np.uint64, len(strings))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, sorted within each text, and where each text starts.

    A text of fewer words is one shingle; a text without words has none. Repeated runs repeat.
    """
    distinct, codes, starts = words(texts)
    word = hashes(distinct)[codes]
    counts = np.diff(starts)
    last = np.repeat(starts[1:], counts)
    here = np.arange(len(word))
    rolled = np.zeros(len(word), np.uint64)
    for step in range(size):
        # Words beyond the end of a short text count as none.
        inside = here + step < last
        following = np.zeros(len(word), np.uint64)
        following[inside] = word[(here + step)[inside]]
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + following
    first = here == np.repeat(starts[:-1], counts)
    keep = (here + size <= last) | first
    out = mix(rolled[keep])
    bounds = np.concatenate([[0], np.cumsum(keep)])[starts]
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        out[a:b].sort()
    return out, bounds


def weighted(ordered: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes of each text with their number of occurrences, and where each text starts."""
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    at = np.flatnonzero(new)
    counts = np.diff(np.concatenate([at, [len(ordered)]]))
    return ordered[at], counts, np.concatenate([[0], np.cumsum(new)])[bounds]


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sorted multisets of hashes: shared occurrences over all."""
    if not len(a) and not len(b):
        return 1.0
    left, left_n = np.unique(a, return_counts=True)
    right, right_n = np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    shared = int(np.minimum(left_n[i], right_n[j]).sum())
    return shared / (len(a) + len(b) - shared)
