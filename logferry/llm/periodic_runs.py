"""Stretches of a text that repeat the same words over and over, and texts without the repeats.

A run of period q equals itself moved by q words. So some block of the text, of a length between
q / 3 and q words and at a place that is a multiple of half its length, stands in the run and again
q words later. All blocks of the lengths 4, 8, 16 ... are looked up in the suffix array of the
text: each is a range of suffixes, and a wavelet tree over the array gives the next of them at or
behind any place. Where copies of a block overlap by half they form a progression, whose ends
alone say which periods are possible. Each candidate is then extended word by word, so what is
returned is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logferry.llm.text import slices, spaced_words

MIN_WORDS = 12
RUNS = "array<struct<start: long, length: long, period: long>>"


def blocks(text: np.ndarray, smallest: int, longest: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """The suffix array of ``text``, sorted as far as ``longest`` items, and for each block length
    the blocks that occur more than once: their starts and ranges in the array.

    Only suffixes that are still equal are sorted again when the compared length doubles.
    """
    n = len(text)
    rank, order = np.zeros(n, np.int64), np.zeros(n, np.int64)
    open_, key, length, found = np.arange(n), text.astype(np.int64), 1, []
    while len(open_):
        by = np.argsort(key, kind="stable")
        open_, key = open_[by], key[by]
        here = np.arange(len(open_))
        group = rank[open_]
        changed = np.concatenate([[True], group[1:] != group[:-1]])
        slot = group + here - np.maximum.accumulate(np.where(changed, here, 0))
        order[slot] = open_
        first = np.concatenate([[True], key[1:] != key[:-1]])
        at = np.flatnonzero(first)
        size = np.repeat(np.diff(np.concatenate([at, [len(open_)]])), np.diff(np.concatenate([at, [len(open_)]])))
        rank[open_] = np.maximum.accumulate(np.where(first, slot, 0))
        open_, size = open_[size > 1], size[size > 1]
        if length >= smallest:
            placed = open_ % max(1, length // 2) == 0
            low = rank[open_[placed]]
            found.append((length, open_[placed], low, low + size[placed]))
        if 2 * length > longest:
            break
        behind = open_ + length
        following = np.where(behind < n, rank[np.minimum(behind, n - 1)] + 1, 0)
        key = rank[open_] * (n + 1) + following
        length *= 2
    return order, found


class WaveletTree:
    """Answers which is the smallest value at or above a bound in a range of an array."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(values.max(initial=0)).bit_length())
        self.levels = []
        for bit in reversed(range(self.bits)):
            zero = (values >> bit & 1) == 0
            packed = np.packbits(zero, bitorder="little")
            packed = np.pad(packed, (0, 16 - len(packed) % 8)).view(np.uint64)
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((bit, packed, counts, int(zero.sum())))
            values = np.concatenate([values[zero], values[~zero]])

    @staticmethod
    def _zeros(packed: np.ndarray, counts: np.ndarray, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return counts[word] + np.bitwise_count(packed[word] & below)

    def successor(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray, none: int) -> np.ndarray:
        """For each range ``low`` to ``high`` its smallest value >= ``bound``, or ``none``."""
        a, b, smaller = low, high, np.zeros(len(low), np.int64)
        for bit, packed, counts, zeros in self.levels:
            a0, b0 = self._zeros(packed, counts, a), self._zeros(packed, counts, b)
            one = (bound >> bit & 1) == 1
            smaller += np.where(one, b0 - a0, 0)
            a, b = np.where(one, zeros + a - a0, a0), np.where(one, zeros + b - b0, b0)
        smaller = np.where(bound >> self.bits > 0, high - low, smaller)
        a, b, value = low, high, np.zeros(len(low), np.int64)
        wanted = np.minimum(smaller, high - low - 1)
        for bit, packed, counts, zeros in self.levels:
            a0, b0 = self._zeros(packed, counts, a), self._zeros(packed, counts, b)
            one = wanted >= b0 - a0
            wanted = wanted - np.where(one, b0 - a0, 0)
            value |= one.astype(np.int64) << bit
            a, b = np.where(one, zeros + a - a0, a0), np.where(one, zeros + b - b0, b0)
        return np.where(smaller < high - low, value, none)


def stretches(text: np.ndarray, starts: np.ndarray, at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The longest stretch around each place ``at`` that repeats with ``period``, inside its part
    of the text (parts begin at ``starts``, whose last entry is the end)."""
    part = np.searchsorted(starts, at, side="right") - 1
    order = np.lexsort((period, part))
    edge = np.flatnonzero((np.diff(part[order]) != 0) | (np.diff(period[order]) != 0)) + 1
    low, high = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    for same in np.split(order, edge) if len(at) else ():
        first, last, step = starts[part[same[0]]], starts[part[same[0]] + 1], period[same[0]]
        own = text[first:last]
        breaks = np.flatnonzero(own[:-step] != own[step:])
        k = np.searchsorted(breaks, at[same] - first)
        bounds = np.concatenate([[-1], breaks, [last - first - step]])
        low[same], high[same] = first + bounds[k] + 1, first + bounds[k + 1] + step
    return low, high


def span(length: int) -> int:
    """So many places in a row always hold a block of ``length`` that starts at a multiple of half of it."""
    return length + max(1, length // 2) - 1


def candidates(text: np.ndarray, starts: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods among which are those of all runs of at least ``min_words``."""
    longest = int(np.diff(starts).max(initial=0))
    smallest = 1
    while span(2 * smallest) <= (min_words + 1) // 2:
        smallest *= 2
    order, levels = blocks(text, smallest, max(smallest, longest))
    at, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if not levels or not len(levels[0][1]):
        return at[0], periods[0]
    # The tree holds only suffixes whose first words occur more than once.
    held = np.zeros(len(text) + 1, np.int64)
    np.add.at(held, levels[0][2], 1), np.add.at(held, levels[0][3], -1)
    inside = np.cumsum(held)[:-1] > 0
    index = np.concatenate([[0], np.cumsum(inside)])
    tree, none = WaveletTree(order[inside]), 4 * len(text) + 4
    for length, here, low, high in levels:
        least = 1 if length == smallest else span(length)
        most = span(2 * length) - 1
        low, high = index[low], index[high]
        copy = tree.successor(low, high, here + least, none)
        while True:
            near = copy <= here + most
            here, low, high, copy = here[near], low[near], high[near], copy[near]
            if not len(here):
                break
            following = tree.successor(low, high, copy + 1, none)
            chained = following - copy <= length // 2
            at.append(here[~chained]), periods.append((copy - here)[~chained])
            if chained.any():
                step, i, o = (following - copy)[chained], here[chained], copy[chained]
                s1, e1 = stretches(text, starts, i, step)
                s2, e2 = stretches(text, starts, o, step)
                same, touching = s1 == s2, (s1 != s2) & (e1 >= s2)
                apart = ~same & ~touching
                at += [i[same], i[apart], i[apart]]
                periods += [step[same], (e2 - e1)[apart], (s2 - s1)[apart]]
                # Between two stretches that touch, every copy in the progression can give a run.
                members = np.maximum(1, (np.minimum(i + most, e2 - length) - o) // step + 1)[touching]
                nth = np.arange(members.sum()) - np.repeat(np.cumsum(members) - members, members)
                at.append(np.repeat(i[touching], members))
                periods.append(np.repeat((o - i)[touching], members) + nth * np.repeat(step[touching], members))
                following[chained] = tree.successor(low[chained], high[chained], np.maximum(e2 - length, o) + 1, none)
            copy = following
    return np.concatenate(at), np.concatenate(periods)


def runs(text: np.ndarray, starts: np.ndarray, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last + 1 place and smallest period of every run in ``text``, by start, then period.

    A run is a stretch of at least ``min_words`` words and two periods that cannot be made longer.
    ``text`` holds whole numbers; each part ends with a number that occurs nowhere else.
    """
    at, period = candidates(text, starts, min_words)
    part = np.searchsorted(starts, at, side="right") - 1
    real = (period > 0) & (at + period < starts[np.minimum(part + 1, len(starts) - 1)])
    at, period = np.unique(np.stack([at[real], period[real]]), axis=1)
    low, high = stretches(text, starts, at, period)
    long = high - low >= np.maximum(min_words, 2 * period)
    low, high, period = low[long], high[long], period[long]
    order = np.lexsort((period, high, low))
    low, high, period = low[order], high[order], period[order]
    # The same stretch is also found with multiples of its period.
    least = np.concatenate([[True], (low[1:] != low[:-1]) | (high[1:] != high[:-1])])[: len(low)]
    low, high, period = low[least], high[least], period[least]
    order = np.lexsort((period, low))
    return low[order], high[order], period[order]


def find_runs(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text", max_rows=1 << 14):
        words, offsets = spaced_words(part["text"])
        codes, n = words.indices.to_numpy(), part.num_rows
        ends = len(words.dictionary) + np.arange(n)
        text = np.insert(codes.astype(np.int64), offsets[1:], ends)
        starts = offsets + np.arange(n + 1)
        low, high, period = runs(text, starts, min_words)
        # Words behind the first period of any run are repeats.
        depth = np.zeros(len(text) + 1, np.int64)
        np.add.at(depth, low + period, 1), np.add.at(depth, high, -1)
        kept = np.delete(np.cumsum(depth)[:-1] == 0, starts[1:] - 1)
        kept_at = np.concatenate([[0], np.cumsum(kept)])[offsets]
        left = words.dictionary.take(pa.array(codes[kept]))
        collapsed = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(kept_at), left), pa.scalar(" ", pa.large_string()))
        document = np.searchsorted(starts, low, side="right") - 1
        fields = [pa.array(x.astype(np.int64)) for x in (low - starts[document], high - low, period)]
        found = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
        runs_at = np.searchsorted(document, np.arange(n + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [part["id"], pa.ListArray.from_arrays(pa.array(runs_at), found), collapsed.cast(pa.string())], ["id", "runs", "collapsed"]
        )


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``runs`` and ``collapsed`` of every row.

    ``runs`` lists ``start`` (a word's number, from 0), ``length`` and ``period`` in words of every
    run, by start and period. ``collapsed`` is the text without the words behind the first period
    of a run, its words joined by single spaces. Words stand between ASCII white space. A null or
    empty text has no runs and an empty ``collapsed``; repeated rows are returned each; texts are
    read whole. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(lambda batches: find_runs(batches, min_words), f"id {kind}, runs {RUNS}, collapsed string")
    return found.withColumnRenamed("id", id_col)
