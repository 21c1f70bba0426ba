"""Per-topic mirror settings in force: the latest setting row per topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logferry.schemas import DEFAULT_MAX_EVENT_BYTES


def settings_in_force(topic_configs: DataFrame) -> DataFrame:
    """The latest row per topic by ``updated_at``, with the codec lower-cased and the limit
    resolved (null means the sink default). Repeated rows of one ``(topic, updated_at)``
    are copies, so ``max_by`` needs no further tie-break. A partial aggregate: no topic's
    history is ever gathered in one place."""
    cols = [c for c in topic_configs.columns if c != "topic"]
    latest = topic_configs.groupBy("topic").agg(
        F.max_by(F.struct(*cols), F.col("updated_at")).alias("s")
    )
    return latest.select(
        "topic",
        *[F.col(f"s.{c}").alias(c) for c in cols],
        F.lower(F.col("s.compression")).alias("codec"),
        F.coalesce(F.col("s.max_event_bytes").cast("bigint"), F.lit(DEFAULT_MAX_EVENT_BYTES).cast("bigint")).alias("limit_bytes"),
    )
