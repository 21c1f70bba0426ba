"""Decoding and adapter jobs: typed keys and values, and records turned into events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logferry.functions.decode import decode_long_unchecked, is_long_bytes, utf8_text, valid_utf8
from logferry.functions.json import is_json_text
from logferry.operators import adapters
from logferry.plans.common import distinct_log, load_settings
from logferry.workspace import run_dir

LONG_TOPICS = ["sensor-readings"]


def _long_ok(c: str):
    return F.col(c).isNull() | is_long_bytes(c)


def typed_decode_longs(spark: SparkSession, data_dir: str, *, topics=LONG_TOPICS, quarantine: str | None = None) -> DataFrame:
    """Keys and values of long topics as signed 64-bit integers; records with a key or value
    of another length go to a quarantine table instead."""
    log = distinct_log(spark, data_dir, topics)
    good = _long_ok("key") & _long_ok("value")
    out = quarantine or f"{run_dir(spark, 'typed_decode_longs')}/quarantine"
    log.where(~good).withColumn(
        "reason", F.lit("a key or value is not 8 bytes")
    ).write.mode("append").parquet(out)
    return log.where(good).select(
        "topic",
        "partition",
        "offset",
        decode_long_unchecked("key").alias("key_long"),
        decode_long_unchecked("value").alias("value_long"),
    )


def typed_decode_strings(spark: SparkSession, data_dir: str, *, topics=("audit_log",)) -> DataFrame:
    """Keys and values as UTF-8 text, each maximal invalid subsequence replaced by U+FFFD."""
    log = distinct_log(spark, data_dir, list(topics))
    return log.select(
        "topic",
        "partition",
        "offset",
        utf8_text("key").alias("key_text"),
        utf8_text("value").alias("value_text"),
        F.coalesce(valid_utf8("value"), F.lit(True)).alias("valid_utf8"),
    )


def invalid_long_records(spark: SparkSession, data_dir: str, *, topics=LONG_TOPICS) -> DataFrame:
    """Records of long topics that cannot be decoded, with the reason."""
    log = distinct_log(spark, data_dir, topics)
    kb = F.octet_length("key")
    vb = F.octet_length("value")
    key_bad = F.col("key").isNotNull() & (kb != 8)
    value_bad = F.col("value").isNotNull() & (vb != 8)
    reason = (
        F.when(key_bad & value_bad, "bad_both")
        .when(key_bad, "bad_key")
        .when(value_bad, "bad_value")
        .when(F.col("value").isNull(), "null_value")
    )
    return log.where(key_bad | value_bad | F.col("value").isNull()).select(
        "topic", "partition", "offset", kb.alias("key_bytes"), vb.alias("value_bytes"), reason.alias("reason")
    )


def invalid_text_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of string and JSON topics that are not valid UTF-8 or, for JSON, not JSON."""
    s = load_settings(spark, data_dir)
    text_topics = s.topics(lambda r: r.value_format in ("string", "json"))
    json_topics = s.topics(lambda r: r.value_format == "json")
    log = distinct_log(spark, data_dir, text_topics).where(F.col("value").isNotNull())
    utf8_ok = valid_utf8("value")
    is_json_topic = F.col("topic").isin(json_topics)
    problem = F.when(~utf8_ok, "bad_utf8").when(is_json_topic & ~is_json_text(F.when(is_json_topic, F.col("value"))), "bad_json")
    return (
        log.select("topic", "partition", "offset", F.octet_length("value").alias("value_bytes"), problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def value_only_events(spark: SparkSession, data_dir: str, *, topics=("clickstream", "payments.v2", "audit_log", "doc-ingest")) -> DataFrame:
    """The default adapter: the value verbatim as body, empty properties; a null value fails."""
    return adapters.to_events(distinct_log(spark, data_dir, list(topics)), adapters.value_only("fail"))


def null_value_events(spark: SparkSession, data_dir: str, *, topics=("inventory-updates", "sensor-readings"), on_null: str = "empty") -> DataFrame:
    """Tombstone topics adapted with a null-value policy (``empty`` sends an empty body)."""
    log = distinct_log(spark, data_dir, list(topics))
    ev = adapters.to_events(log, adapters.value_only(on_null), keep=("value",))
    return ev.select("topic", "partition", "offset", "body", F.col("value").isNull().alias("was_null"), "properties")


def header_properties_adapter(spark: SparkSession, data_dir: str, *, topics=("clickstream", "payments.v2")) -> DataFrame:
    """Value as body, record headers as properties (last repeat of a key wins)."""
    return adapters.to_events(distinct_log(spark, data_dir, list(topics)), adapters.with_headers("fail"))


def json_envelope(spark: SparkSession, data_dir: str, *, topics=("clickstream", "audit_log")) -> DataFrame:
    """Key and value combined into one JSON object per body."""
    return adapters.to_events(distinct_log(spark, data_dir, list(topics)), adapters.json_envelope())


def decode_longs(log: DataFrame) -> DataFrame:
    """Keys and values read as signed 64-bit big-endian integers; any other length fails."""
    from logferry.functions.decode import decode_long

    return log.select("topic", "partition", "offset", decode_long("key").alias("key_long"), decode_long("value").alias("value_long"))


# DuckDB statements of what the jobs above return, over the tables as views of their names.

_DISTINCT_LOG = 'SELECT DISTINCT ON (topic, "partition", "offset") * FROM log_records'
# Signed 64-bit value of 8 big-endian bytes.
_BE8 = "(CASE WHEN {c} IS NULL THEN NULL ELSE (((('0x' || hex({c}))::UBIGINT::HUGEINT + 9223372036854775808::HUGEINT) % 18446744073709551616::HUGEINT) - 9223372036854775808::HUGEINT)::BIGINT END)"

TYPED_DECODE_LONGS_SQL = f"""SELECT topic, "partition", "offset", {_BE8.format(c='key')} AS key_long, {_BE8.format(c='value')} AS value_long
FROM ({_DISTINCT_LOG}) WHERE topic = 'sensor-readings'
  AND (key IS NULL OR octet_length(key) = 8) AND (value IS NULL OR octet_length(value) = 8)"""

VALUE_ONLY_EVENTS_SQL = f"""SELECT topic, "partition", "offset", value AS body, MAP {{}}::MAP(VARCHAR, VARCHAR) AS properties
FROM ({_DISTINCT_LOG}) WHERE topic IN ('clickstream', 'payments.v2', 'audit_log', 'doc-ingest')"""

NULL_VALUE_EVENTS_SQL = f"""SELECT topic, "partition", "offset", coalesce(value, ''::BLOB) AS body, value IS NULL AS was_null,
       MAP {{}}::MAP(VARCHAR, VARCHAR) AS properties
FROM ({_DISTINCT_LOG}) WHERE topic IN ('inventory-updates', 'sensor-readings')"""

INVALID_LONG_RECORDS_SQL = f"""WITH l AS (SELECT * FROM ({_DISTINCT_LOG}) WHERE topic = 'sensor-readings'),
f AS (SELECT topic, "partition", "offset", octet_length(key)::INTEGER AS key_bytes, octet_length(value)::INTEGER AS value_bytes,
             key IS NOT NULL AND octet_length(key) <> 8 AS kb, value IS NOT NULL AND octet_length(value) <> 8 AS vb,
             value IS NULL AS vn FROM l)
SELECT topic, "partition", "offset", key_bytes, value_bytes,
       CASE WHEN kb AND vb THEN 'bad_both' WHEN kb THEN 'bad_key' WHEN vb THEN 'bad_value' ELSE 'null_value' END AS reason
FROM f WHERE kb OR vb OR vn"""
