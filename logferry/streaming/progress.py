"""Which offsets a mirror has delivered, as one small table that monitors can read."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logferry.operators.offsets import KEYS
from logferry.schemas import RANGE
from logferry.workspace import read_written

PROGRESS = T.StructType([T.StructField("epoch", T.LongType()), *RANGE.fields])


class ProgressTable:
    """Half-open offset ranges per micro-batch and log partition, appended after delivery.

    The ranges of a partition meet: each starts where the one before ended, so offsets missing
    from the log leave no holes, and a late repeat moves nothing back. The current positions, one
    per log partition, are read once when a mirror starts and then kept by it, so that no
    micro-batch reads the history. Use one table for each checkpoint.
    """

    def __init__(self, path: str):
        self.path, self._ends, self._last = path, None, -1

    def read(self, spark: SparkSession) -> DataFrame:
        return read_written(spark, self.path, PROGRESS)

    def positions(self, spark: SparkSession) -> DataFrame:
        """The next offset to read per log partition, and the last epoch that advanced it."""
        advanced = F.when(F.col("until_offset") > F.col("from_offset"), F.col("epoch"))
        return self.read(spark).groupBy(*KEYS).agg(F.max("until_offset").alias("until_offset"), F.max(advanced).alias("epoch"))

    def _load(self, spark: SparkSession) -> None:
        if self._ends is None:
            rows = self.read(spark).groupBy(*KEYS).agg(F.max("until_offset").alias("until"), F.max("epoch").alias("epoch")).collect()
            self._ends = {(r.topic, r.partition): r.until for r in rows}
            self._last = max((r.epoch for r in rows), default=-1)

    def next_epoch(self, spark: SparkSession) -> int:
        self._load(spark)
        return self._last + 1

    def record(self, spark: SparkSession, ranges: list, epoch: int) -> None:
        """Append the ``ranges`` of a delivered micro-batch, rows of ``RANGE``.

        A micro-batch that was recorded before a stop and ran again adds no second set of rows.
        """
        self._load(spark)
        known = all(self._ends.get((r.topic, r.partition), -1) >= r.until_offset for r in ranges)
        if not ranges or (epoch <= self._last and known):
            return
        rows = []
        for r in ranges:
            start = self._ends.get((r.topic, r.partition), r.from_offset)
            rows.append((epoch, r.topic, r.partition, start, max(start, r.until_offset), r.n_records))
        # From Arrow, the rows need no Python task.
        kinds = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        table = pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], PROGRESS.names)
        spark.createDataFrame(table, PROGRESS).coalesce(1).write.mode("append").parquet(self.path)
        self._ends |= {(topic, partition): until for _, topic, partition, _, until, _ in rows}
        self._last = max(self._last, epoch)
