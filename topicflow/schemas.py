"""Declared schemas. Payloads are bound to these on read; nothing is inferred from data."""

from pyspark.sql import types as T

# Envelope of a record read from a topic (the columns a topic reader delivers).
ENVELOPE = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestamp_type", T.IntegerType(), True),
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

# A record is identified by its topic position.
POSITION = ["topic", "partition", "offset"]

# JSON field names of a log payload, in the order of the log record.
LOG_FIELDS = ["hostname", "namespace", "log_type", "message", "@timestamp"]

# Name of the column holding a payload that could not be parsed.

# Log payload: every field is read as text; a non-text JSON value keeps its JSON text.
LOG_PAYLOAD = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in LOG_FIELDS]
)

# User payload: integers are read as text first, so quoted ("28") and plain (28) both
# decode; the text is validated and cast afterwards.
USER_PAYLOAD = T.StructType(
    [
        T.StructField("name", T.StringType(), True),
        T.StructField("age", T.StringType(), True),
        T.StructField("gender", T.StringType(), True),
        T.StructField("address", T.StringType(), True),
    ]
)

# Rows of the user table.
USER = T.StructType(
    [
        T.StructField("name", T.StringType(), True),
        T.StructField("age", T.IntegerType(), True),
        T.StructField("gender", T.IntegerType(), True),
        T.StructField("address", T.StringType(), True),
    ]
)

# Rows of the log table; num is nullable because the sampled job leaves it out.
LOG_TABLE = T.StructType(
    [
        T.StructField("hostname", T.StringType(), True),
        T.StructField("namespace", T.StringType(), True),
        T.StructField("log_type", T.StringType(), True),
        T.StructField("cid", T.StringType(), True),
        T.StructField("timestamp", T.StringType(), True),
        T.StructField("num", T.IntegerType(), True),
    ]
)

# Entity made from a comma-separated line.
ENTITY = T.StructType(
    [T.StructField("id", T.StringType(), True), T.StructField("name", T.StringType(), True)]
)

# Committed positions of consumer groups.
CONSUMER_OFFSETS = T.StructType(
    [
        T.StructField("group_id", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("committed_offset", T.LongType(), True),
        T.StructField("commit_time", T.TimestampType(), True),
        T.StructField("metadata", T.StringType(), True),
    ]
)

ENTITY_LINES = T.StructType(
    [T.StructField("line_id", T.LongType(), True), T.StructField("value", T.StringType(), True)]
)

# Where a consumer group starts in a topic partition, and whether a commit or the reset policy says so.
START_POSITIONS = T.StructType(
    [
        T.StructField("group_id", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("start_offset", T.LongType(), True),
        T.StructField("origin", T.StringType(), True),
    ]
)

# Quarantined log records: position and the raw payload.
QUARANTINE_LOG = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

# Quarantined user records also name the first reason found.
QUARANTINE_USER = T.StructType([*QUARANTINE_LOG.fields, T.StructField("reason", T.StringType(), True)])
