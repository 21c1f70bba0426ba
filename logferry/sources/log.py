"""Reading a partitioned log: from a broker, a stored Parquet log, or a file stream.

Options are layered the way a consumer's are: built-in defaults, then the user's map, then
explicit arguments; the last layer wins. They are checked before anything is read.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logferry.schemas import LOG

# Consumer defaults: read from the earliest record when the group has no position, and never
# let the client commit on its own (progress is recorded only after delivery).
DEFAULT_OPTIONS = {
    "auto.offset.reset": "earliest",
    "enable.auto.commit": "false",
}

# Consumer keys that Spark's reader manages itself and that users may not set.
UNSETTABLE_KEYS = ("key.deserializer", "value.deserializer")


class OptionError(ValueError):
    """Raised before any row is read when the connection options are unusable."""


@dataclass(frozen=True)
class LogOptions:
    """Resolved options of a log read: where from, which topics, and consumer settings."""

    topics: tuple[str, ...]
    brokers: str | None = None
    path: str | None = None
    consumer: Mapping[str, str] = field(default_factory=dict)
    starts: Mapping[str, Mapping[int, int]] | None = None

    @property
    def starting_offsets(self) -> str:
        if self.starts is not None:
            return json.dumps({t: {str(p): o for p, o in sorted(ps.items())} for t, ps in sorted(self.starts.items())})
        return str(self.consumer.get("auto.offset.reset", "earliest")).lower()

    def kafka_reader_options(self) -> dict[str, str]:
        """The options for Spark's ``kafka`` source: consumer keys get the ``kafka.`` prefix."""
        out = {
            "kafka.bootstrap.servers": self.brokers or "",
            "subscribe": ",".join(self.topics),
            "startingOffsets": self.starting_offsets,
            "includeHeaders": "true",
        }
        for key, value in self.consumer.items():
            if key in ("auto.offset.reset", "enable.auto.commit", "bootstrap.servers"):
                continue
            if key == "group.id":
                out["kafka.group.id"] = str(value)
                continue
            out[f"kafka.{key}"] = str(value)
        return out


def _is_true(value) -> bool:
    if isinstance(value, bool):
        return value
    return str(value).strip().lower() == "true"


def validate_options(
    topics: Iterable[str] | None,
    *,
    brokers: str | None = None,
    path: str | None = None,
    options: Mapping[str, object] | None = None,
    starts: Mapping[str, Mapping[int, int]] | None = None,
) -> LogOptions:
    """Layer and check the options of a log read; raise :class:`OptionError` when unusable.

    Rejected: no broker and no stored path; an empty topic list; auto-commit switched on,
    whether given as a boolean or as the text ``true`` in any case; the deserializer keys,
    since decoding is a column job (see :mod:`logferry.functions.decode`); ``starts`` that lack
    a topic, as the broker reader needs the start of every partition.
    """
    merged: dict[str, object] = dict(DEFAULT_OPTIONS)
    merged.update(options or {})
    if brokers is not None:
        merged["bootstrap.servers"] = brokers
    topic_list = tuple(topics) if topics is not None else ()
    if not topic_list:
        raise OptionError("at least one topic is required")
    if any(not isinstance(t, str) or t == "" for t in topic_list):
        raise OptionError("topic names must be non-empty strings")
    resolved_brokers = merged.get("bootstrap.servers")
    if not resolved_brokers and not path:
        raise OptionError("either bootstrap.servers (a broker) or a stored log path is required")
    if _is_true(merged.get("enable.auto.commit", "false")):
        raise OptionError("enable.auto.commit must be off: progress is recorded after delivery")
    for key in UNSETTABLE_KEYS:
        if key in merged:
            raise OptionError(f"{key} cannot be set; decode keys and values with column functions")
    if starts is not None and (missing := [t for t in topic_list if not starts.get(t)]):
        raise OptionError(f"no start offsets for {missing}")
    consumer = {k: str(v) for k, v in merged.items()}
    return LogOptions(
        topics=topic_list,
        brokers=str(resolved_brokers) if resolved_brokers else None,
        path=path,
        consumer=consumer,
        starts={t: starts[t] for t in topic_list} if starts is not None else None,
    )


def select_pattern(log: DataFrame, pattern: str) -> DataFrame:
    """Keep the records of topics whose whole name matches the regular expression."""
    return log.where(F.col("topic").rlike(rf"(?s)^(?:{pattern})\z"))


def select_topics(log: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Keep the records of the named topics (exact names); the merged stream of several topics.

    A plain ``IN`` filter, which Catalyst pushes into the Parquet scan.
    """
    names = list(topics)
    if not names:
        raise OptionError("at least one topic is required")
    return log.where(F.col("topic").isin(names))


def _stream_location(path: str) -> tuple[str, str | None]:
    """A file stream watches a folder: a single stored file is watched through its folder."""
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        return os.path.dirname(local) or ".", os.path.basename(local)
    return path, None


def read_log(
    spark: SparkSession,
    *,
    topics: Iterable[str] | None = None,
    topic_pattern: str | None = None,
    brokers: str | None = None,
    path: str | None = None,
    options: Mapping[str, object] | None = None,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    starts: Mapping[str, Mapping[int, int]] | None = None,
) -> DataFrame:
    """Read the log of ``topics`` with the log record schema.

    With ``path`` the log is a stored Parquet table (or a folder that a file stream watches);
    otherwise it is read from the brokers with Spark's ``kafka`` source. The schema is always
    given, never inferred. ``starts`` gives the first offset of every partition
    (:func:`logferry.operators.offsets.start_map`); a stream that has a checkpoint continues from
    that instead, as Spark does.
    """
    if starts is not None and (path or topic_pattern is not None):
        raise OptionError("start offsets are for named topics of a broker")
    if topic_pattern is not None:
        if topics is not None:
            raise OptionError("give either topics or a topic pattern, not both")
        if not topic_pattern:
            raise OptionError("the topic pattern is empty")
        opts = validate_options([topic_pattern], brokers=brokers, path=path, options=options)
    else:
        opts = validate_options(topics, brokers=brokers, path=path, options=options, starts=starts)

    def choose(df):
        return select_pattern(df, topic_pattern) if topic_pattern is not None else select_topics(df, opts.topics)

    if opts.path:
        if streaming:
            reader = spark.readStream.schema(LOG)
            if max_files_per_trigger:
                reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
            folder, pattern = _stream_location(opts.path)
            if pattern:
                reader = reader.option("pathGlobFilter", pattern)
            df = reader.parquet(folder)
        else:
            df = spark.read.schema(LOG).parquet(opts.path)
        return choose(df)
    reader = spark.readStream if streaming else spark.read
    kafka_options = opts.kafka_reader_options()
    if topic_pattern is not None:
        kafka_options.pop("subscribe")
        kafka_options["subscribePattern"] = topic_pattern
    reader = reader.format("kafka").options(**kafka_options)
    if streaming and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    df = reader.load()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LOG.fields])
