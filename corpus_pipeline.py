"""From raw documents to sampled encodings: the stages of a training corpus, one after another.

Each stage takes the documents that the one before it kept and returns those that it keeps; the
last returns their encodings. What a stage returns is written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logferry.llm.decontamination import without_leaks
from logferry.llm.exact_dedup import drop_exact_duplicates
from logferry.llm.language_id import keep_known_languages
from logferry.llm.near_dedup import drop_near_duplicates
from logferry.llm.segmentations import default_model, segmentations
from logferry.llm.tables import stored, table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return keep_known_languages(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, table(spark, sf_dir, "benchmark"))


def encodings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled segmentations of every document."""
    return segmentations(docs, default_model())


STAGES = [
    ("known languages", known_languages),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("benchmark texts", benchmark_texts),
    ("encodings", encodings),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
