"""Row schemas shared by every operator.

``LOG`` is the shape of a record as a partitioned log source delivers it, ``EVENT`` the
message a sink receives (the source coordinate is kept so that deliveries can be audited
and deduplicated), ``PACKED`` an event with its send batch, and ``RANGE`` the half-open
offset range a read or a delivery covers.
"""

from pyspark.sql import types as T

HEADER = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
])

LOG = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("headers", T.ArrayType(HEADER)),
])

PROPERTIES = T.MapType(T.StringType(), T.StringType())

EVENT = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("properties", PROPERTIES),
])

PACKED = T.StructType(EVENT.fields + [
    T.StructField("size_bytes", T.LongType()),
    T.StructField("batch_no", T.LongType()),
    T.StructField("oversize", T.BooleanType()),
])

RANGE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("from_offset", T.LongType()),
    T.StructField("until_offset", T.LongType()),
    T.StructField("n_records", T.LongType()),
])

HUB_EVENT = T.StructType([
    T.StructField("hub_partition", T.IntegerType()),
    T.StructField("sequence_number", T.LongType()),
    T.StructField("enqueued_time", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("properties", PROPERTIES),
])

GROUP_COMMIT = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("commit_time", T.TimestampType()),
    T.StructField("metadata", T.StringType()),
])

TOPIC_CONFIG = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("key_format", T.StringType()),
    T.StructField("value_format", T.StringType()),
    T.StructField("compression", T.StringType()),
    T.StructField("mirror_enabled", T.BooleanType()),
    T.StructField("max_event_bytes", T.IntegerType()),
    T.StructField("cleanup_policy", T.StringType()),
    T.StructField("retention_ms", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])

COORDINATE = ["topic", "partition", "offset"]
PARTITION_KEY = ["topic", "partition"]

# The sink's documented event limit: 256 KiB.
DEFAULT_MAX_EVENT_BYTES = 262144
