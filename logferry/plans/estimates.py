"""Estimates for planning a mirror: distinct keys, size quantiles, compression, heavy keys.

Each uses a mergeable summary that is built per task and combined, so memory stays bounded
however large a topic or a day is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logferry.functions.gzip import gzip_size
from logferry.operators.dedup import distinct_records
from logferry.operators.joins import join_small
from logferry.plans.common import distinct_log, log_table
from logferry.workspace import cut_lineage

# Below this estimate, a (topic, day) is recounted exactly: sketches are least reliable
# for small sets, and small sets are cheap to count.
EXACT_BELOW = 1000
# HyperLogLog with 2^14 registers: about 0.8% relative standard error.
HLL_LG_K = 14


def _utc_day(ts):
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def approx_distinct_keys(spark: SparkSession, data_dir: str, *, exact_below: int = EXACT_BELOW) -> DataFrame:
    """Per topic and UTC day: estimated distinct keys (HyperLogLog sketches merged across
    tasks; recounted exactly where small) and the exact number of records."""
    log = distinct_log(spark, data_dir, columns=["key", "timestamp"]).where(
        F.col("key").isNotNull() & (F.unix_micros("timestamp") >= 0)
    )
    keyed = log.select("topic", _utc_day(F.col("timestamp")).alias("day"), "key")
    est = keyed.groupBy("topic", "day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("key", HLL_LG_K)).alias("approx_keys"),
        F.count(F.lit(1)).alias("n_records"),
    )
    small = est.where(F.col("approx_keys") < exact_below).select("topic", "day")
    exact = keyed.join(small, ["topic", "day"]).groupBy("topic", "day").agg(
        F.count_distinct("key").alias("exact_keys")
    )
    return est.join(exact, ["topic", "day"], "left").select(
        "topic", "day", F.coalesce("exact_keys", "approx_keys").cast("bigint").alias("approx_keys"), "n_records"
    )


def approx_value_size_quantiles(spark: SparkSession, data_dir: str, *, accuracy: int = 10000) -> DataFrame:
    """Per topic: median, 90th and 99th percentile of value size (Greenwald-Khanna sketches,
    rank error about 1/accuracy), with the exact count and maximum."""
    sizes = distinct_log(spark, data_dir, columns=[F.octet_length("value").cast("bigint").alias("s")]).where(
        F.col("s").isNotNull()
    )
    agg = sizes.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("s", [0.5, 0.9, 0.99], accuracy).alias("q"),
        F.max("s").alias("max_bytes"),
    )
    return agg.select(
        "topic", "n",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
        "max_bytes",
    )


def sample_flag(fraction: float, seed: int = 42):
    """A reproducible Bernoulli draw per coordinate (a hash, not the task's random stream),
    so a retried task samples the same records."""
    h = F.xxhash64(F.lit(seed), "topic", "partition", "offset")
    return F.pmod(h, F.lit(1 << 30)) < F.lit(int(fraction * (1 << 30)))


def approx_compression_ratio(
    spark: SparkSession, data_dir: str, *, fraction: float = 0.05, take_all_below: int = 1000
) -> DataFrame:
    """Per topic: gzip ratio estimated from a sample of records (all records of small topics);
    only sampled values are compressed. The counts go to the records, not the records of a topic to one task."""
    counts = distinct_log(spark, data_dir, columns=[F.col("value").isNotNull().alias("valued")]).where("valued").groupBy("topic").agg(F.count("*").alias("_n"))
    j = join_small(log_table(spark, data_dir).where(F.col("value").isNotNull()), cut_lineage(counts), "topic")
    picked = distinct_records(j.where((F.col("_n") < take_all_below) | sample_flag(fraction)))
    sized = picked.select("topic", F.octet_length("value").cast("bigint").alias("raw"), gzip_size("value").alias("gz"))
    agg = sized.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_sampled"), F.sum("raw").alias("raw"), F.sum("gz").alias("gz")
    )
    return agg.select("topic", "n_sampled", F.when(F.col("raw") > 0, F.col("gz") / F.col("raw")).alias("est_ratio"))


def approx_heavy_keys(spark: SparkSession, data_dir: str, *, share: float = 0.01) -> DataFrame:
    """Per topic, the keys holding at least ``share`` of its keyed records.

    Counts come from a partial (map-side) aggregation that spills to disk, so memory stays
    bounded; the counts reported are exact, which is within any allowed error.
    """
    log = distinct_log(spark, data_dir, columns=["key"]).where(F.col("key").isNotNull())
    per_key = log.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("est_records"))
    totals = log.groupBy("topic").agg(F.count(F.lit(1)).alias("_t"))
    return per_key.join(totals, "topic").where(F.col("est_records") >= F.lit(share) * F.col("_t")).select(
        "topic", "key", "est_records"
    )
