"""Records that reach no sink, or ranges with holes, must not go unnoticed. Records are made up."""

import datetime as dt

from logferry.schemas import LOG
from logferry.sources.log import select_pattern, validate_options

NOW = dt.datetime(2026, 3, 3)


def records(spark, *coords):
    return spark.createDataFrame([(None, b"x", topic, 0, offset, NOW, 0, None) for topic, offset in coords], LOG)


def test_pattern_matches_names_with_line_breaks(spark):
    log = records(spark, ("a\nb", 1), ("c", 2))
    assert select_pattern(log, ".*").count() == 2
    assert select_pattern(log, "a").count() == 0


def test_broker_reads_ask_for_headers():
    assert validate_options(["a"], brokers="b:9092").kafka_reader_options()["includeHeaders"] == "true"
