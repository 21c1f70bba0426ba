"""Benchmark items in documents: item-sized windows that share runs of five words with an item.

A leaked item shares a run of five words with the document, so only windows that line up such a
run with its place in the item are looked at; any other window would fail the final check. The
longest word of a run leads to it, so that most words of a document cost one lookup. The runs of
each window are joined to those of all items of its length, which gives exactly what is asked for:
the share of the item's runs that the window holds, each weighted by how few items have it. No
fingerprint stands between, as none of a fixed radius keeps every similar pair.

All of it is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logferry.llm.near_dedup import row_number
from logferry.llm.tables import stored, table
from logferry.llm.text import BETWEEN_WORDS, SHINGLE_WORDS

#: Characters of scripts that put no space between words; each counts as a word.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"

SIMILAR = 0.8
#: Runs of words in the benchmark up to which they are sent to all executors (about 50 MB).
SENT_RUNS = 1_000_000


def word_array(text: Column) -> Column:
    return F.array_remove(F.split(F.regexp_replace(F.lower(text), UNSPACED, " $1 "), BETWEEN_WORDS), "")


def run_hashes(words: str) -> Column:
    """A hash of every run of five words of an array; fewer words are one run."""
    return F.expr(f"transform(sequence(1, greatest(1, size({words}) - {SHINGLE_WORDS - 1})), i -> xxhash64(slice({words}, i, {SHINGLE_WORDS})))")


def prepared_items(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """A row for every run of words of each item: ``item``, its ``n`` words, the run's
    ``place``, hash and ``weight``, its longest word ``key`` and where in the run that is.

    Items without a word drop out.
    """
    items = benchmark.select(F.col(id_col).alias("item"), word_array(F.col(text_col)).alias("words")).where("size(words) > 0")
    items = stored(items.dropDuplicates().withColumn("n", F.size("words")), "items")
    runs = items.select("item", "n", "words", F.posexplode(run_hashes("words")).alias("place", "run"))
    longest = F.expr(f"array_max(transform(slice(words, place + 1, {SHINGLE_WORDS}), (w, i) -> struct(length(w) AS size, w AS key, i AS shift)))")
    runs = stored(runs.withColumn("longest", longest).select("item", "n", "place", "run", "longest.key", "longest.shift"), "item-runs")
    weights = runs.groupBy("run").agg((1 / F.count_distinct("item")).alias("weight"))
    return stored(runs.join(weights, "run"), "weighted-runs")


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``row``, ``item_id``, ``similarity``, ``start`` (word, from 0) and ``n_words`` of the best
    window for each document and item in it.

    ``docs`` has ``row`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. Null texts and
    items without a word are in no leak. An item of up to five words is found wherever all of it
    occurs, so leave out items too short to tell a leak. Rows that share a number count as one document.
    """
    runs = prepared_items(benchmark, "item_id", "text")
    places = runs.select("key", "shift", "run", "place", "n").distinct()
    few = runs.count() <= SENT_RUNS
    places = F.broadcast(places) if few else places
    cut = docs.select("row", word_array(F.col("text")).alias("words"))
    # The outer form keeps Spark from cutting every text once more to test for empty ones.
    hits = cut.select("row", "words", F.posexplode_outer("words").alias("at", "key")).join(places, "key")
    hits = hits.where(f"at >= shift AND run = xxhash64(slice(words, at - shift + 1, least(n, {SHINGLE_WORDS})))")
    start = F.expr("greatest(0, least(at - shift - place, size(words) - n))")
    windows = hits.select("row", "n", "words", start.alias("start")).select("row", "n", "start", F.expr("slice(words, start + 1, n)").alias("window"))
    # Told apart by content too, as documents may share a number.
    windows = windows.withColumn("content", F.xxhash64("window")).dropDuplicates(["row", "n", "start", "content"])
    windows = stored(windows.select("row", "n", "start", "content", F.array_distinct(run_hashes("window")).alias("held")), "windows")

    owned = runs.select("item", "n", "run", "weight").distinct()
    totals = owned.groupBy("item").agg(F.sum("weight").alias("total"))
    owned = stored(owned.join(totals, "item"), "items-with-runs")
    owned = F.broadcast(owned) if few else owned
    found = windows.select("row", "n", "start", "content", F.explode("held").alias("run")).join(owned, ["n", "run"])
    found = found.groupBy("row", "n", "start", "content", "item").agg(F.sum("weight").alias("shared"), F.first("total").alias("total"))
    # Rounded, as sums differ in their last digits by the order of the runs.
    found = found.withColumn("similarity", F.round(F.col("shared") / F.col("total"), 12)).where(F.col("similarity") >= SIMILAR)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"), "n")).alias("best")
    found = found.groupBy("row", "item").agg(best)
    return found.select("row", F.col("item").alias("item_id"), "best.similarity", (-F.col("best.before")).alias("start"), F.col("best.n").alias("n_words"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; columns keep names and order."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    row = row_number(names[docs.columns.index(id_col)], names[docs.columns.index(text_col)])
    plain = docs.toDF(*names).withColumn("row", row)
    texts = plain.select("row", F.col(names[docs.columns.index(text_col)]).alias("text"))
    leaked = stored(leaks(texts, benchmark).select("row").distinct(), "leaked-documents")
    return plain.join(leaked, "row", "left_anti").select(*names).toDF(*docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    docs = table(spark, data_dir, "documents").select(F.col("doc_id").alias("row"), "text")
    return leaks(docs, table(spark, data_dir, "benchmark")).withColumnRenamed("row", "doc_id")
