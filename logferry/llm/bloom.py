"""Bloom filters of fixed largest size, built by aggregation and tested inside tasks.

A filter sets one bit for every number put into it. It has 16 bits for each number up to 16 MB
in all, so it can be sent to every executor. A number whose bit is not set was certainly not
put in; with very many numbers more others pass too, so an exact step must follow.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_EACH = 16
LEAST_BITS, MOST_BITS = 1 << 20, 1 << 27  # 128 KB to 16 MB
PART_BITS = 8 * 4096  # of one row that bitmap_construct_agg makes


def bits_for(count: int) -> int:
    """The size of a filter for ``count`` numbers, a power of two."""
    return min(MOST_BITS, max(LEAST_BITS, 1 << (BITS_EACH * count).bit_length()))


def bitmap(numbers: DataFrame, bits: int) -> np.ndarray:
    """The filter of the only column of ``numbers``, which holds no negative number."""
    at = numbers.toDF("at").select(F.col("at") % bits)
    parts = at.toDF("at").groupBy(F.expr(f"at div {PART_BITS}").alias("part")).agg(F.expr(f"bitmap_construct_agg(at % {PART_BITS})").alias("bits"))
    out = np.zeros(bits // 8, np.uint8)
    for row in parts.toLocalIterator():
        out[row.part * PART_BITS // 8 :][: PART_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return out


def tester(filter_df: DataFrame, filter_bits: np.ndarray) -> Callable[[str], Column]:
    """A function of a column name that tells which of its numbers may be in the filter."""
    shared = filter_df.sparkSession.sparkContext.broadcast(filter_bits)

    @F.pandas_udf("boolean")
    def may_hold(numbers: pd.Series) -> pd.Series:
        at = numbers.to_numpy(np.int64) % (8 * len(shared.value))
        return pd.Series((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return may_hold
