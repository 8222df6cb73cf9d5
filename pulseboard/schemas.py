"""Fixed schemas of the stored tables. Nothing is inferred from the data."""

from pyspark.sql import types as T

# The nine fields an event message carries, in wire order.
EVENT_FIELDS = (
    "event_id",
    "user_id",
    "content_id",
    "action",
    "platform",
    "region",
    "session_id",
    "timestamp",
    "duration_seconds",
)
STRING_FIELDS = EVENT_FIELDS[:7]

# Known values of the low-cardinality columns.
KNOWN_ACTIONS = ("view", "like", "share", "comment")
KNOWN_PLATFORMS = ("mobile", "web", "tablet")
INTERACTIONS = ("like", "share", "comment")

USER_EVENTS = T.StructType(
    [T.StructField(name, T.StringType()) for name in STRING_FIELDS]
    + [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("duration_seconds", T.IntegerType()),
        T.StructField("event_date", T.DateType()),
    ]
)
USER_EVENT_COLUMNS = tuple(f.name for f in USER_EVENTS.fields)

WIRE_EVENTS = T.StructType(
    [
        T.StructField("log_partition", T.LongType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("log_partition", T.LongType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
        T.StructField("reject_reason", T.StringType()),
    ]
)

CONTENT_CATALOG = T.StructType(
    [
        T.StructField("content_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("length_seconds", T.IntegerType()),
    ]
)

_ROLLUP_MEASURES = [
    T.StructField("event_count", T.LongType()),
    T.StructField("unique_users", T.LongType()),
    T.StructField("unique_content", T.LongType()),
]

HOURLY_ENGAGEMENT = T.StructType(
    [
        T.StructField("hour", T.TimestampType()),
        T.StructField("action", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
    + _ROLLUP_MEASURES
)

ENGAGEMENT_KPIS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("action", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
    + _ROLLUP_MEASURES
)

# Hourly partials that merge exactly: counts add, sketches union.
HOURLY_PARTIALS = T.StructType(
    [
        T.StructField("hour", T.TimestampType()),
        T.StructField("action", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("users_sketch", T.BinaryType()),
        T.StructField("content_sketch", T.BinaryType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
