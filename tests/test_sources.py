"""Connection options are layered and checked before anything is read."""

import pytest

from logferry.sources.log import OptionError, read_log, validate_options


def test_argument_wins_over_user_map():
    opts = validate_options(["t"], brokers="arg:9092", options={"bootstrap.servers": "map:9092"})
    assert opts.brokers == "arg:9092"
    assert opts.kafka_reader_options()["kafka.bootstrap.servers"] == "arg:9092"


def test_defaults_start_from_earliest_with_auto_commit_off():
    opts = validate_options(["t"], brokers="b:1")
    assert opts.starting_offsets == "earliest"
    assert opts.consumer["enable.auto.commit"] == "false"


@pytest.mark.parametrize("value", [True, "true", "TRUE", " True "])
def test_auto_commit_on_is_rejected(value):
    with pytest.raises(OptionError):
        validate_options(["t"], brokers="b:1", options={"enable.auto.commit": value})


def test_empty_topic_list_is_rejected():
    with pytest.raises(OptionError):
        validate_options([], brokers="b:1")


def test_no_broker_and_no_path_is_rejected():
    with pytest.raises(OptionError):
        validate_options(["t"])


def test_other_consumer_keys_pass_with_prefix():
    opts = validate_options(["a", "b"], brokers="b:1", options={"security.protocol": "SSL", "group.id": "g"})
    kafka = opts.kafka_reader_options()
    assert kafka["kafka.security.protocol"] == "SSL"
    assert kafka["kafka.group.id"] == "g"
    assert kafka["subscribe"] == "a,b"


def test_rejected_before_reading(spark):
    with pytest.raises(OptionError):
        read_log(spark, topics=[], path="/nonexistent/log_records.parquet")


def test_topic_subscription_is_a_union_of_single_topics(spark, sf001):
    path = f"{sf001}/log_records.parquet"
    both = read_log(spark, topics=["clickstream", "payments.v2"], path=path).count()
    one = read_log(spark, topics=["clickstream"], path=path).count()
    two = read_log(spark, topics=["payments.v2"], path=path).count()
    assert both == one + two
    assert read_log(spark, topics=["Clickstream"], path=path).count() == 0


def test_log_scan_job_checks_options_first(spark, sf001):
    from logferry.plans import monitoring

    with pytest.raises(OptionError):
        monitoring.log_scan(spark, sf001, options={"enable.auto.commit": "TRUE"})
    assert monitoring.log_scan(spark, sf001, options={"security.protocol": "SSL"}).count() > 0
