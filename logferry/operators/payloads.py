"""Payload compression and decompression as jobs over the body column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logferry.functions.gzip import gunzip, gzip_compress, normalize_codec


def compress_events(events: DataFrame, codec: str | None = "gzip", *, topics=None, keep_nulls: bool = False) -> DataFrame:
    """Compress each body on its own (properties unchanged, no marker added).

    ``codec=None`` leaves the events as they are; unsupported codecs are rejected when the
    plan is built. With ``topics``, only events of those topics are compressed. A null body
    fails the query, as every event must have a body, unless ``keep_nulls`` leaves it null.
    """
    if normalize_codec(codec) is None:
        return events
    body = F.col("body")
    guarded = body if keep_nulls else F.when(body.isNull(), F.raise_error(F.lit("an event has a null body")).cast("binary")).otherwise(body)
    if topics is None:
        return events.withColumn("body", gzip_compress(guarded))
    return events.withColumn(
        "body", F.when(F.col("topic").isin(list(topics)), gzip_compress(guarded)).otherwise(body)
    )


def decompress_events(events: DataFrame, codec: str | None = "gzip") -> tuple[DataFrame, DataFrame]:
    """``(decoded, quarantined)``: bodies decompressed into ``value``, and the events whose
    body is not a complete, valid gzip stream (kept whole, for a quarantine table)."""
    if normalize_codec(codec) is None:
        return events.withColumn("value", F.col("body")), events.limit(0)
    tried = events.withColumn("_g", gunzip("body"))
    ok = tried.where(F.col("_g.ok")).withColumn("value", F.col("_g.value")).drop("_g")
    bad = tried.where(~F.col("_g.ok")).drop("_g")
    return ok, bad
