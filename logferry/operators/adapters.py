"""Adapters: one event per record, as column expressions (no per-row Python).

An adapter maps a ``LOG`` row to the body and properties of one ``EVENT``; it cannot filter
or fan out. The source coordinate ``(topic, partition, offset)`` is always kept next to
the message so that deliveries can be audited and deduplicated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logferry.functions.decode import decode_long, utf8_text
from logferry.schemas import PROPERTIES

#: Fail the job, leave the record out, send an empty body, or give it to the reject table.
NULL_POLICIES = ("fail", "skip", "empty", "route")


def empty_properties() -> Column:
    return F.create_map().cast(PROPERTIES)


def _null_guarded_value(policy: str) -> Column:
    if policy not in NULL_POLICIES:
        raise ValueError(f"on_null must be one of {NULL_POLICIES}")
    v = F.col("value")
    if policy == "empty":
        return F.coalesce(v, F.lit(b"").cast("binary"))
    return v


def _required(condition: Column, message: str) -> Column:
    """A filter condition that fails the query where ``condition`` is false.

    As a filter it is evaluated however the result is used (a count prunes unused columns,
    not filters)."""
    return F.when(condition, F.lit(True)).otherwise(F.raise_error(F.lit(message)).cast("boolean"))


def value_only(on_null: str = "fail") -> Callable[[DataFrame], tuple[Column, Column]]:
    """The default adapter: the value verbatim as the body, no properties, key dropped."""

    def adapter(log: DataFrame):
        return _null_guarded_value(on_null), empty_properties()

    adapter.on_null = on_null
    adapter.guards = _null_guards(on_null)
    return adapter


def _null_guards(on_null: str):
    if on_null == "fail":
        return [(F.col("value").isNotNull(), "a record has a null value")]
    return []


def header_properties(headers: Column) -> Column:
    """Headers as properties: non-null values decoded as UTF-8 (invalid bytes become U+FFFD);
    null values and null keys are left out; when a key repeats, its last occurrence wins."""
    usable = F.filter(headers, lambda h: h["value"].isNotNull() & h["key"].isNotNull())
    last = F.filter(
        usable,
        lambda h, i: ~F.exists(
            F.slice(usable, i + 2, F.greatest(F.size(usable) - i - 1, F.lit(0))),
            lambda later: later["key"] == h["key"],
        ),
    )
    entries = F.transform(last, lambda h: F.struct(h["key"].alias("key"), utf8_text(h["value"]).alias("value")))
    return F.coalesce(F.map_from_entries(entries), empty_properties()).cast(PROPERTIES)


def with_headers(on_null: str = "fail"):
    """Forward the value and copy the record headers into the event properties."""

    def adapter(log: DataFrame):
        return _null_guarded_value(on_null), header_properties(F.col("headers"))

    adapter.on_null = on_null
    adapter.guards = _null_guards(on_null)
    return adapter


def with_key(on_null: str = "fail"):
    """Forward the value, with the record's key as base64 text in the property ``key`` (no
    property when the key is null), so that any key survives."""

    def adapter(log: DataFrame):
        key = F.create_map(F.lit("key"), F.base64("key"))
        return _null_guarded_value(on_null), F.when(F.col("key").isNull(), empty_properties()).otherwise(key).cast(PROPERTIES)

    adapter.on_null = on_null
    adapter.guards = _null_guards(on_null)
    return adapter


def json_envelope():
    """Key and value, decoded as UTF-8, in one JSON object ``{"key": ..., "value": ...}``.

    Null becomes JSON null (the member is kept); nothing is trimmed or re-cased.
    """

    def adapter(log: DataFrame):
        obj = F.struct(utf8_text("key").alias("key"), utf8_text("value").alias("value"))
        body = F.encode(F.to_json(obj, {"ignoreNullFields": "false"}), "UTF-8")
        return body, empty_properties()

    adapter.on_null = "envelope"
    return adapter


def long_records():
    """Keys and values that are 8-byte longs: the body is the value as decimal text, the key
    goes to the property ``key`` (no property when the key is null). Other lengths fail."""

    def adapter(log: DataFrame):
        value = decode_long("value")
        key = decode_long("key")
        body = F.encode(value.cast("string"), "UTF-8")
        props = F.when(key.isNull(), empty_properties()).otherwise(
            F.create_map(F.lit("key"), key.cast("string"))
        ).cast(PROPERTIES)
        return body, props

    adapter.on_null = "fail"
    adapter.guards = _null_guards("fail") + [
        (F.col("value").isNull() | (F.octet_length("value") == 8), "a long value must be exactly 8 bytes"),
        (F.col("key").isNull() | (F.octet_length("key") == 8), "a long key must be exactly 8 bytes"),
    ]
    return adapter


def to_events(log: DataFrame, adapter=None, *, keep: tuple[str, ...] = (), keep_nulls: bool = False) -> DataFrame:
    """Apply an adapter to every record: ``EVENT`` rows, one per input row.

    ``adapter`` returns ``(body, properties)`` column expressions for a log DataFrame; the
    default is :func:`value_only`. With ``on_null="skip"`` records whose value is null are
    dropped before the adapter runs, and with ``"route"`` the caller takes them apart; with
    ``keep_nulls`` both stay, with a null body. ``keep`` names extra input columns to carry along.
    """
    adapter = adapter or value_only()
    if not keep_nulls and getattr(adapter, "on_null", None) in ("skip", "route"):
        log = log.where(F.col("value").isNotNull())
    for condition, message in getattr(adapter, "guards", []):
        log = log.where(_required(condition, message))
    body, props = adapter(log)
    return log.select(
        "topic", "partition", "offset", body.alias("body"), props.alias("properties"), *keep
    )


def python_adapter(fn, columns=("key", "value", "topic", "partition", "offset")):
    """An adapter written in Python, run Arrow-batched (never per row through the JVM).

    ``fn(batch: pandas.DataFrame) -> (bodies, properties)`` receives a batch of records with
    ``columns`` and returns a sequence of body bytes and a sequence of property dicts, one
    each per record (it maps; it cannot filter or fan out).
    """
    import pandas as pd
    import pyarrow as pa
    from pyspark.sql import types as T

    out_type = T.StructType([T.StructField("body", T.BinaryType()), T.StructField("properties", PROPERTIES)])
    arrow_type = pa.struct([("body", pa.binary()), ("properties", pa.map_(pa.string(), pa.string()))])

    def run(*arrays):
        batch = pd.DataFrame({name: arr.to_pandas() for name, arr in zip(columns, arrays)})
        bodies, props = fn(batch)
        bodies, props = list(bodies), [list((p or {}).items()) for p in props]
        if len(bodies) != len(batch) or len(props) != len(batch):
            raise ValueError("an adapter must return exactly one event per record")
        if any(b is None for b in bodies):
            raise ValueError("an adapter returned an event without a body")
        return pa.StructArray.from_arrays(
            [pa.array(bodies, type=pa.binary()), pa.array(props, type=pa.map_(pa.string(), pa.string()))],
            fields=list(arrow_type),
        )

    udf = F.arrow_udf(run, out_type)

    def adapter(log: DataFrame):
        ev = udf(*[F.col(c) for c in columns])
        return ev["body"], ev["properties"]

    adapter.on_null = "python"
    return adapter
