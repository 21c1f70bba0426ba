"""logferry: mirror partitioned, keyed event logs into tables and size-limited sinks on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators (decode, adapt, compress,
pack, deduplicate, track offsets) plus batch and streaming jobs built from them. Batch
backfills and Structured Streaming micro-batches share the same operators.
"""

from logferry.schemas import EVENT, LOG, PACKED, RANGE

__all__ = ["EVENT", "LOG", "PACKED", "RANGE"]
