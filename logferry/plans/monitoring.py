"""Monitoring jobs over the stored log and the group commits: lag, gaps, skew, hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logferry.operators.dedup import copy_report, distinct_records
from logferry.operators.failover import with_range_start
from logferry.operators.offsets import advance_offsets, latest_positions, log_bounds, offset_ranges, resume_from
from logferry.operators.scans import with_previous, with_prior_max
from logferry.plans.common import distinct_log, log_table, settings
from logferry.schemas import LOG
from logferry.sources.log import read_log
from logferry.sources.tables import read_table, table_path
from logferry.workspace import cut_lineage, read_written, run_dir

KEYS = ["topic", "partition"]
MIRROR_GROUP = "mirror-prod"


def _micros_floor(ts, unit_micros: int):
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(unit_micros)))


def _set_time(c: str = "timestamp"):
    """Record times at or after 1970-01-01; earlier ones mean the producer set none."""
    return F.unix_micros(F.col(c)) >= 0


def log_scan(spark: SparkSession, data_dir: str, *, options=None) -> DataFrame:
    """The stored log with the log record schema, after the connection options are checked.

    Every topic is subscribed by pattern; repeats are kept, columns unchanged.
    """
    return read_log(spark, topic_pattern=".*", path=table_path(data_dir, "log_records"), options=options)


def topic_subscribe(spark: SparkSession, data_dir: str, *, topics=("clickstream", "payments.v2")) -> DataFrame:
    """The records of the named topics, as one stream over several topics."""
    return read_log(spark, topics=list(topics), path=table_path(data_dir, "log_records"))


def offset_ranges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-open offset range and record count of every partition of the log."""
    return offset_ranges(log_table(spark, data_dir))


def partition_byte_summary(spark: SparkSession, data_dir: str, *, topics=("clickstream", "payments.v2")) -> DataFrame:
    """What would arrive per partition of two mirrored topics, and where to resume."""
    sized = distinct_log(spark, data_dir, list(topics), columns=[F.octet_length("value").alias("value_bytes")])
    return arrival_summary(sized, F.col("value_bytes"))


def arrival_summary(log: DataFrame, value_bytes: Column | None = None) -> DataFrame:
    """Per partition of a log: value-only events, body bytes (null values count 0 bytes),
    and the half-open offset range, i.e. where a mirror would resume."""
    return log.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.coalesce(F.sum(F.octet_length("value") if value_bytes is None else value_bytes), F.lit(0)).cast("bigint").alias("body_bytes"),
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
    )


def _positions(spark, data_dir, group_id=None):
    return latest_positions(read_table(spark, data_dir, "group_commits"), group_id=group_id)


def resume_from_offsets(spark: SparkSession, data_dir: str, *, group_id: str = MIRROR_GROUP, default: str = "earliest") -> DataFrame:
    """Records from the group's committed positions on (earliest where it has none)."""
    pos = _positions(spark, data_dir, group_id).select(*KEYS, "committed_offset")
    out = distinct_records(resume_from(log_table(spark, data_dir), pos, default=default))
    return out.select("topic", "partition", "offset", "key", "value", "timestamp")


def resume_latest_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`resume_from_offsets` for ``mirror-dr``, skipping partitions it never committed."""
    return resume_from_offsets(spark, data_dir, group_id="mirror-dr", default="latest")


def latest_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's current position per partition, flagging positions that moved back."""
    commits = read_table(spark, data_dir, "group_commits")
    agg = commits.groupBy("group_id", *KEYS).agg(
        F.max(F.struct("commit_time", "committed_offset")).alias("_l"),
        F.count_distinct(F.struct("committed_offset", "commit_time", "metadata")).alias("n_commits"),
        F.max("committed_offset").alias("max_committed"),
    )
    return agg.select(
        "group_id", *KEYS,
        F.col("_l.committed_offset").alias("committed_offset"),
        F.col("_l.commit_time").alias("commit_time"),
        "n_commits", "max_committed",
        (F.col("_l.committed_offset") < F.col("max_committed")).alias("moved_backwards"),
    )


def commit_offsets_upsert(spark: SparkSession, data_dir: str, *, group_id: str = MIRROR_GROUP, offsets_table: str | None = None) -> DataFrame:
    """Merge the log's delivered ranges into the group's positions, never moving back, and
    append one commit row (with this run's time) per changed position."""
    out = offsets_table or f"{run_dir(spark, 'commit_offsets_upsert')}/group_commits"
    commits = read_table(spark, data_dir, "group_commits")
    commits = commits.unionByName(read_written(spark, out, commits.schema)).where(F.col("group_id") == group_id)
    pos = latest_positions(commits)
    group_topics = commits.select("topic").distinct()
    ranges = offset_ranges(log_table(spark, data_dir)).join(group_topics, "topic")
    ranges = ranges.select(F.lit(group_id).alias("group_id"), *KEYS, "until_offset")
    # Positions are read from the table that is written below, so they are fixed first.
    merged = cut_lineage(advance_offsets(pos, ranges))
    merged.where("changed").select(
        "group_id", *KEYS, "committed_offset", F.current_timestamp().alias("commit_time"), F.lit(None).cast("string").alias("metadata")
    ).write.mode("append").parquet(out)
    return merged


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's lag per partition in records, bytes and offsets behind the log end."""
    commits = read_table(spark, data_dir, "group_commits")
    log = distinct_log(spark, data_dir, columns=[F.octet_length("value").alias("value_bytes")])
    bounds = log_bounds(log)
    rows = commits.select("group_id", "topic").distinct().join(bounds, "topic")
    pos = latest_positions(commits).select("group_id", *KEYS, "committed_offset")
    rows = rows.join(pos, ["group_id", *KEYS], "left")
    small = rows.select("group_id", *KEYS, "committed_offset")
    # Records are counted between neighbouring positions, and only the counts meet the groups.
    cuts = pos.where("committed_offset is not null").select(*KEYS, F.col("committed_offset").alias("cut"))
    between = with_range_start(log, cuts, KEYS, "offset", "range").groupBy(*KEYS, "range").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("value_bytes"), F.lit(0)).alias("bytes")
    )
    behind = between.join(small, KEYS).where(F.col("committed_offset").isNull() | (F.col("range") >= F.col("committed_offset")))
    lag = behind.groupBy("group_id", *KEYS).agg(F.sum("n").alias("lag_records"), F.sum("bytes").alias("lag_bytes"))
    out = rows.join(lag, ["group_id", *KEYS], "left")
    start = F.greatest(F.coalesce(F.col("committed_offset"), F.col("log_start")), F.col("log_start"))
    return out.select(
        "group_id", *KEYS, "committed_offset", "log_start", "log_end",
        F.coalesce("lag_records", F.lit(0)).cast("bigint").alias("lag_records"),
        F.coalesce("lag_bytes", F.lit(0)).cast("bigint").alias("lag_bytes"),
        F.greatest(F.col("log_end") - start, F.lit(0)).cast("bigint").alias("lag_offsets"),
    )


def stale_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions a mirror cannot resume from as they are: unknown partition, expired, ahead."""
    pos = _positions(spark, data_dir)
    bounds = log_bounds(log_table(spark, data_dir))
    j = pos.join(bounds, KEYS, "left")
    problem = (
        F.when(F.col("log_start").isNull(), "unknown_partition")
        .when(F.col("committed_offset") < F.col("log_start"), "expired")
        .when(F.col("committed_offset") > F.col("log_end"), "ahead")
    )
    return j.select("group_id", *KEYS, "committed_offset", "log_start", "log_end", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in each partition's offsets (compaction, transaction markers)."""
    offs = log_table(spark, data_dir).select(*KEYS, "offset").distinct()
    paired = with_previous(offs, KEYS, "offset", [])
    gap = F.col("offset") - F.col("prev_offset") - 1
    return paired.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum((gap > 0).cast("bigint")).alias("n_gaps"),
        F.coalesce(F.sum(F.when(gap > 0, gap)), F.lit(0)).cast("bigint").alias("missing_offsets"),
        F.coalesce(F.max(F.when(gap > 0, gap)), F.lit(0)).cast("bigint").alias("largest_gap"),
    )


def late_records(spark: SparkSession, data_dir: str, *, tolerance_ms: int = 60_000) -> DataFrame:
    """Records whose create time is well before that of an earlier offset in the partition."""
    log = distinct_log(spark, data_dir, columns=["timestampType", "timestamp"]).where(
        (F.col("timestampType") == 0) & _set_time()
    )
    with_max = with_prior_max(log.select(*KEYS, "offset", "timestamp"), KEYS, "offset", "timestamp", "prior_max")
    lateness = F.unix_millis("prior_max") - F.unix_millis("timestamp")
    return with_max.where(F.unix_micros("prior_max") - F.unix_micros("timestamp") > tolerance_ms * 1000).select(
        *KEYS, "offset", "timestamp", "prior_max", lateness.alias("lateness_ms")
    )


def throughput_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and payload bytes per topic and UTC minute of record time."""
    log = distinct_log(spark, data_dir, columns=["timestamp", F.octet_length("value").alias("value_bytes")]).where(_set_time())
    return minute_counts(log)


def minute_counts(log: DataFrame) -> DataFrame:
    return log.groupBy("topic", _micros_floor(F.col("timestamp"), 60_000_000).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.coalesce(F.sum("value_bytes"), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.sum(F.col("value_bytes").isNull().cast("bigint")).alias("n_null_values"),
    )


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unevenly records and bytes spread over each topic's partitions."""
    per = distinct_log(spark, data_dir, columns=[F.octet_length("value").alias("_len")]).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.coalesce(F.sum("_len"), F.lit(0)).cast("bigint").alias("value_bytes"),
    )
    w = Window.partitionBy("topic")
    total = F.sum("n_records").over(w)
    parts = F.count(F.lit(1)).over(w)
    return per.select(
        *KEYS, "n_records", "value_bytes",
        (F.col("n_records") / total).alias("share"),
        (F.col("n_records") / (total / parts)).alias("ratio_to_mean"),
    )


def hot_keys_topk(spark: SparkSession, data_dir: str, *, k: int = 10, buckets: int = 1024) -> DataFrame:
    """The ``k`` most frequent keys per topic (ties by key bytes), with share and partitions.

    Top-k runs in two steps: the best ``k`` per hash bucket of keys, then the best ``k``
    among those, so no task ranks all keys of a topic.
    """
    log = distinct_log(spark, data_dir, columns=["key"]).where(F.col("key").isNotNull())
    per_key = log.groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_distinct("partition").alias("n_partitions")
    )
    order = [F.col("n_records").desc(), F.col("key").asc()]
    bucket = F.pmod(F.xxhash64("key"), F.lit(buckets))
    local = per_key.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("topic", "_b").orderBy(*order))
    ).where(F.col("_r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("topic").orderBy(*order))).where(
        F.col("rank") <= k
    )
    keyed = log.groupBy("topic").agg(F.count(F.lit(1)).alias("_keyed"))
    return ranked.join(keyed, "topic").select(
        "topic", F.col("rank").cast("int").alias("rank"), "key", "n_records",
        (F.col("n_records") / F.col("_keyed")).alias("share"), "n_partitions",
    )


def topic_settings_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic's settings in force, flagging unsupported codecs and topics without records."""
    s = settings(spark, data_dir)
    counts = distinct_log(spark, data_dir, columns=[]).groupBy("topic").agg(F.count(F.lit(1)).alias("n"))
    j = s.join(counts, "topic", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("codec").isNotNull() & (F.col("codec") != "gzip"), "unsupported_codec")
        .when(n == 0, "no_records")
        .otherwise("ok")
    )
    return j.select("topic", "codec", "limit_bytes", "mirror_enabled", n.alias("n_records"), status.alias("status"))


def dedupe_stored_log(spark: SparkSession, data_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """One row per record of a log dump that repeats runs of records; the repeated
    coordinates and their copy counts are written as a report next to the clean log."""
    log = log_table(spark, data_dir)
    out = out_dir or run_dir(spark, "dedupe_stored_log")
    copy_report(log).write.mode("overwrite").parquet(f"{out}/repeats")
    distinct_records(log).write.mode("overwrite").parquet(f"{out}/log")
    return spark.read.schema(LOG).parquet(f"{out}/log")


# DuckDB statements of what the jobs above return, over the tables as views of their names.
# Tests compare each job with its statement.

_DISTINCT_LOG = 'SELECT DISTINCT ON (topic, "partition", "offset") * FROM log_records'
_LATEST = """SELECT group_id, topic, "partition", committed_offset, commit_time FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                 ORDER BY commit_time DESC, committed_offset DESC) AS rn
    FROM group_commits) WHERE rn = 1"""
_SETTINGS = """SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY topic ORDER BY updated_at DESC) AS rn FROM topic_configs
) WHERE rn = 1"""

LOG_SCAN_SQL = "SELECT * FROM log_records"

TOPIC_SUBSCRIBE_SQL = "SELECT * FROM log_records WHERE topic IN ('clickstream', 'payments.v2')"

OFFSET_RANGES_SQL = """SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(DISTINCT "offset") AS n_records
FROM log_records GROUP BY ALL"""

PARTITION_BYTE_SUMMARY_SQL = f"""SELECT topic, "partition", count(*) AS n_events,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS body_bytes,
       min("offset") AS from_offset, max("offset") + 1 AS until_offset
FROM ({_DISTINCT_LOG}) WHERE topic IN ('clickstream', 'payments.v2') GROUP BY ALL"""

RESUME_FROM_OFFSETS_SQL = f"""WITH pos AS ({_LATEST})
SELECT l.topic, l."partition", l."offset", l.key, l.value, l."timestamp"
FROM ({_DISTINCT_LOG}) l
LEFT JOIN (SELECT * FROM pos WHERE group_id = 'mirror-prod') p USING (topic, "partition")
WHERE p.committed_offset IS NULL OR l."offset" >= p.committed_offset"""

RESUME_LATEST_DEFAULT_SQL = f"""WITH pos AS ({_LATEST})
SELECT l.topic, l."partition", l."offset", l.key, l.value, l."timestamp"
FROM ({_DISTINCT_LOG}) l
JOIN (SELECT * FROM pos WHERE group_id = 'mirror-dr') p USING (topic, "partition")
WHERE l."offset" >= p.committed_offset"""

LATEST_COMMITS_SQL = f"""WITH pos AS ({_LATEST}),
agg AS (SELECT group_id, topic, "partition",
               count(DISTINCT (committed_offset, commit_time, metadata)) AS n_commits,
               max(committed_offset) AS max_committed
        FROM group_commits GROUP BY ALL)
SELECT group_id, topic, "partition", p.committed_offset, p.commit_time, a.n_commits, a.max_committed,
       p.committed_offset < a.max_committed AS moved_backwards
FROM pos p JOIN agg a USING (group_id, topic, "partition")"""

COMMIT_OFFSETS_UPSERT_SQL = f"""WITH pos AS (SELECT * FROM ({_LATEST}) WHERE group_id = 'mirror-prod'),
topics AS (SELECT DISTINCT topic FROM group_commits WHERE group_id = 'mirror-prod'),
ranges AS (SELECT topic, "partition", max("offset") + 1 AS until_offset FROM log_records
           WHERE topic IN (SELECT topic FROM topics) GROUP BY ALL)
SELECT 'mirror-prod' AS group_id, coalesce(p.topic, r.topic) AS topic, coalesce(p."partition", r."partition") AS "partition",
       greatest(coalesce(p.committed_offset, r.until_offset), coalesce(r.until_offset, p.committed_offset)) AS committed_offset,
       p.committed_offset IS NULL OR greatest(coalesce(p.committed_offset, r.until_offset), coalesce(r.until_offset, p.committed_offset)) <> p.committed_offset AS changed
FROM pos p FULL JOIN ranges r ON p.topic = r.topic AND p."partition" = r."partition"
"""

CONSUMER_LAG_SQL = f"""WITH log AS ({_DISTINCT_LOG}),
bounds AS (SELECT topic, "partition", min("offset") AS log_start, max("offset") + 1 AS log_end FROM log GROUP BY ALL),
rows AS (SELECT g.group_id, b.* FROM (SELECT DISTINCT group_id, topic FROM group_commits) g JOIN bounds b USING (topic)),
pos AS ({_LATEST})
SELECT r.group_id, r.topic, r."partition", p.committed_offset, r.log_start, r.log_end,
       (SELECT count(*) FROM log l WHERE l.topic = r.topic AND l."partition" = r."partition"
          AND (p.committed_offset IS NULL OR l."offset" >= p.committed_offset))::BIGINT AS lag_records,
       (SELECT coalesce(sum(octet_length(l.value)), 0) FROM log l WHERE l.topic = r.topic AND l."partition" = r."partition"
          AND (p.committed_offset IS NULL OR l."offset" >= p.committed_offset))::BIGINT AS lag_bytes,
       greatest(r.log_end - greatest(coalesce(p.committed_offset, r.log_start), r.log_start), 0)::BIGINT AS lag_offsets
FROM rows r LEFT JOIN pos p USING (group_id, topic, "partition")"""

STALE_COMMITS_SQL = f"""WITH pos AS ({_LATEST}),
bounds AS (SELECT topic, "partition", min("offset") AS log_start, max("offset") + 1 AS log_end FROM log_records GROUP BY ALL),
j AS (SELECT p.group_id, p.topic, p."partition", p.committed_offset, b.log_start, b.log_end,
             CASE WHEN b.log_start IS NULL THEN 'unknown_partition'
                  WHEN p.committed_offset < b.log_start THEN 'expired'
                  WHEN p.committed_offset > b.log_end THEN 'ahead' END AS problem
      FROM pos p LEFT JOIN bounds b USING (topic, "partition"))
SELECT * FROM j WHERE problem IS NOT NULL"""

OFFSET_GAPS_SQL = """WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records),
d AS (SELECT *, "offset" - lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1 AS gap FROM o)
SELECT topic, "partition", count(*) AS n_records, count(*) FILTER (WHERE gap > 0) AS n_gaps,
       coalesce(sum(gap) FILTER (WHERE gap > 0), 0)::BIGINT AS missing_offsets,
       coalesce(max(gap) FILTER (WHERE gap > 0), 0)::BIGINT AS largest_gap
FROM d GROUP BY ALL"""

LATE_RECORDS_SQL = f"""WITH r AS (SELECT topic, "partition", "offset", "timestamp" FROM ({_DISTINCT_LOG})
                      WHERE "timestampType" = 0 AND "timestamp" >= TIMESTAMPTZ '1970-01-01 00:00:00+00'),
m AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM r)
SELECT topic, "partition", "offset", "timestamp", prior_max,
       (epoch_ms(prior_max) - epoch_ms("timestamp"))::BIGINT AS lateness_ms
FROM m WHERE epoch_us(prior_max) - epoch_us("timestamp") > 60000000"""

THROUGHPUT_BY_MINUTE_SQL = f"""SELECT topic, to_timestamp(floor(epoch_us("timestamp") / 60000000) * 60) AS window_start,
       count(*) AS n_records, coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
       count(*) FILTER (WHERE value IS NULL) AS n_null_values
FROM ({_DISTINCT_LOG}) WHERE "timestamp" >= TIMESTAMPTZ '1970-01-01 00:00:00+00' GROUP BY ALL"""

PARTITION_SKEW_SQL = f"""WITH p AS (SELECT topic, "partition", count(*) AS n_records,
                            coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes
                     FROM ({_DISTINCT_LOG}) GROUP BY ALL)
SELECT topic, "partition", n_records, value_bytes,
       n_records / sum(n_records) OVER (PARTITION BY topic) AS share,
       n_records / (sum(n_records) OVER (PARTITION BY topic) / count(*) OVER (PARTITION BY topic)) AS ratio_to_mean
FROM p"""

HOT_KEYS_TOPK_SQL = f"""WITH l AS (SELECT * FROM ({_DISTINCT_LOG}) WHERE key IS NOT NULL),
k AS (SELECT topic, key, count(*) AS n_records, count(DISTINCT "partition") AS n_partitions FROM l GROUP BY ALL),
t AS (SELECT topic, count(*) AS keyed FROM l GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY n_records DESC, key ASC) AS rank FROM k)
SELECT r.topic, r.rank::INTEGER AS rank, r.key, r.n_records, r.n_records / t.keyed AS share, r.n_partitions
FROM r JOIN t USING (topic) WHERE r.rank <= 10"""

TOPIC_SETTINGS_CHECK_SQL = f"""WITH s AS ({_SETTINGS}),
c AS (SELECT topic, count(*) AS n FROM ({_DISTINCT_LOG}) GROUP BY ALL)
SELECT s.topic, lower(s.compression) AS codec, coalesce(s.max_event_bytes, 262144)::BIGINT AS limit_bytes, s.mirror_enabled,
       coalesce(c.n, 0)::BIGINT AS n_records,
       CASE WHEN lower(s.compression) IS NOT NULL AND lower(s.compression) <> 'gzip' THEN 'unsupported_codec'
            WHEN coalesce(c.n, 0) = 0 THEN 'no_records' ELSE 'ok' END AS status
FROM s LEFT JOIN c USING (topic)"""

DEDUPE_STORED_LOG_SQL = "SELECT DISTINCT * FROM log_records"
