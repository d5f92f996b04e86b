"""Fixed schemas of the listing pipeline's layers.

Bronze keeps the payload text untouched next to its arrival stamp; silver
holds the twelve payload fields as text plus the stamp and two audit columns;
gold is a type-by-state cube. Every field is nullable, as the feed is dirty.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve payload fields of a directory listing, in payload order.
PAYLOAD_FIELDS = (
    "id",
    "name",
    "brewery_type",
    "street",
    "city",
    "state",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
)

# Fields that decide which of two deliveries with the same stamp wins: every
# payload field but the id, compared in this order.
TIE_FIELDS = tuple(f for f in PAYLOAD_FIELDS if f != "id")

PAYLOAD_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in PAYLOAD_FIELDS])

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("json_str", T.StringType(), True),
        T.StructField("ts_ingestion", T.TimestampType(), True),
    ]
)

AUDIT_COLUMNS = ("created_at", "updated_at")

SILVER_SCHEMA = T.StructType(
    list(PAYLOAD_SCHEMA.fields)
    + [
        T.StructField("ts_ingestion", T.TimestampType(), True),
        T.StructField("created_at", T.TimestampType(), True),
        T.StructField("updated_at", T.TimestampType(), True),
    ]
)

SILVER_COLUMNS = tuple(f.name for f in SILVER_SCHEMA.fields)

# Cube dimensions of the gold table.
CUBE_DIMS = ("brewery_type", "state")

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("brewery_type", T.StringType(), True),
        T.StructField("state", T.StringType(), True),
        T.StructField("brewery_count", T.LongType(), True),
        T.StructField("gid", T.LongType(), True),
    ]
)

# Columns of a topic record, as Spark's Kafka source delivers them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

FETCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("attempt_id", T.LongType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("page", T.LongType(), True),
        T.StructField("ts", T.TimestampType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("n_sent", T.LongType(), True),
        T.StructField("fetch_ms", T.LongType(), True),
        T.StructField("publish_ms", T.LongType(), True),
    ]
)

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("stage", T.StringType(), True),
        T.StructField("try_number", T.IntegerType(), True),
        T.StructField("started_at", T.TimestampType(), True),
        T.StructField("ended_at", T.TimestampType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("rows_out", T.LongType(), True),
    ]
)

PAGE_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("snapshot_id", T.LongType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("page", T.LongType(), True),
        T.StructField("per_page", T.IntegerType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("status_code", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)
