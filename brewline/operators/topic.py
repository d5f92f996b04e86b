"""Reports over topic records shaped like Spark's Kafka source rows.

(topic, partition, offset) identifies a record. Values are UTF-8 JSON
payloads, NULL for a tombstone; keys are listing ids as UTF-8.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewline.functions.payload import is_object, parse_payload, utf8_text
from brewline.operators.sequences import day_bucket, in_reach, with_last_seen

# Two deliveries of the same key and value this close together count as a re-send.
RESEND_WINDOW = dt.timedelta(minutes=10)



def decoded(messages: DataFrame) -> DataFrame:
    """Messages with ``text`` (the value if valid UTF-8) and ``is_object``."""
    text = utf8_text("value")
    return messages.withColumn("text", text).withColumn("is_object", is_object("text"))


def message_decode_failures(messages: DataFrame) -> DataFrame:
    """Per partition: messages, NULL values, invalid UTF-8 and non-object text."""
    d = decoded(messages)
    return d.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(F.col("value").isNotNull() & F.col("text").isNull()).alias("invalid_utf8"),
        F.count_if(F.col("text").isNotNull() & ~F.col("is_object")).alias("not_json"),
    )


def key_value_mismatch(messages: DataFrame) -> DataFrame:
    """Messages whose key differs from the id inside their payload.

    The mismatch test sits inside one generator over the parsed payload, so
    each value is parsed once rather than again for a pushed-down filter.
    """
    d = decoded(messages).where(F.col("is_object"))
    pair = F.struct(
        F.col("key").cast("string").alias("key_text"), parse_payload("text", "id string").getField("id").alias("payload_id")
    )

    def mismatch(p):
        same = p["payload_id"].isNotNull() & (p["payload_id"] == p["key_text"])
        return ~F.coalesce(same, F.lit(False))

    out = d.select("partition", "offset", F.explode(F.filter(F.array(pair), mismatch)).alias("p"))
    return out.select("partition", "offset", "p.key_text", "p.payload_id")


def topic_latest_per_key(messages: DataFrame) -> DataFrame:
    """Compacted topic: per key the newest record, tombstones included."""
    order = F.struct("timestamp", "partition", "offset")
    rec = F.struct("value", "partition", "offset", "timestamp")
    out = messages.groupBy("key").agg(F.max_by(rec, order).alias("r"), F.count(F.lit(1)).alias("messages"))
    return out.select("key", "r.value", "r.partition", "r.offset", "r.timestamp", "messages")


def topic_offset_ranges(messages: DataFrame) -> DataFrame:
    """Per topic partition: offset range, count, gaps and time span."""
    out = messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    missing = F.col("max_offset") - F.col("min_offset") + F.lit(1) - F.col("messages")
    return out.select("topic", "partition", "min_offset", "max_offset", "messages", missing.alias("missing"), "first_ts", "last_ts")


TOPIC_OFFSET_RANGES_SQL = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       CAST(count(*) AS BIGINT) AS messages,
       max("offset") - min("offset") + 1 - count(*) AS missing,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM listing_messages GROUP BY topic, "partition"
"""


def topic_resends(messages: DataFrame, window: dt.timedelta = RESEND_WINDOW) -> DataFrame:
    """Records repeating the key and non-NULL value of an earlier record of
    their partition at most ``window`` before.

    The earlier record is the nearest one in offset order that is stamped in
    that reach, whatever stands between. Records meet per content and time
    bucket, so one frequently repeated payload does not load a single task.
    """
    rows = messages.where(F.col("value").isNotNull()).select("partition", "offset", "key", "value", F.unix_micros("timestamp").alias("at"))
    reach = window // dt.timedelta(microseconds=1)
    near = Window.partitionBy("partition", "key", "value", "bucket").orderBy("at").rangeBetween(-reach, 0)
    d = in_reach(rows, "at", reach).withColumn("copies", F.collect_list(F.struct("offset", "at")).over(near)).where("own")
    d = d.withColumn("first", F.array_max(F.filter("copies", lambda c: c.getField("offset") < F.col("offset")))).where(F.col("first").isNotNull())
    return d.select("partition", "offset", F.col("first.offset").alias("original_offset"), F.floor((F.col("at") - F.col("first.at")) / 1000).cast("bigint").alias("lag_ms"))


def with_earliest(messages: DataFrame, content: list[str], among: dict[str, Column], window: dt.timedelta = RESEND_WINDOW) -> DataFrame:
    """Add, for each name in ``among``, the least offset of a record with the same partition and content at most ``window`` before.

    Only records that meet the condition of that name count. A record whose own
    offset is greater than the earliest one is a re-send.
    """
    reach = window // dt.timedelta(microseconds=1)
    near = Window.partitionBy("partition", *content, "bucket").orderBy("at").rangeBetween(-reach, 0)
    placed = in_reach(messages.withColumn("at", F.unix_micros("timestamp")), "at", reach)
    return placed.withColumns({name: F.min(F.when(where, F.col("offset"))).over(near) for name, where in among.items()}).where("own").drop("at", "bucket", "own")


def keyed_messages(bronze: DataFrame) -> DataFrame:
    """Landed records as keyed messages: key = the payload id as text, or the
    empty string when the id is absent or null; value = the payload text.

    Only payloads that are one JSON object are records; empty and broken
    payloads are not published.
    """
    records = bronze.where(is_object("json_str"))
    key = F.coalesce(parse_payload("json_str", "id string").getField("id"), F.lit(""))
    return records.select(key.alias("key"), F.col("json_str").alias("value"), "ts_ingestion")


DECODED_MESSAGES_SQL = """
SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN json_type(txt) = 'OBJECT' ELSE false END AS is_object
FROM (SELECT *, try(decode(value)) AS txt FROM listing_messages)
"""

MESSAGE_DECODE_FAILURES_SQL = f"""
SELECT "partition", CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE value IS NOT NULL AND txt IS NULL) AS BIGINT) AS invalid_utf8,
       CAST(count(*) FILTER (WHERE txt IS NOT NULL AND NOT is_object) AS BIGINT) AS not_json
FROM ({DECODED_MESSAGES_SQL}) GROUP BY "partition"
"""

KEY_VALUE_MISMATCH_SQL = f"""
SELECT "partition", "offset", try(decode(key)) AS key_text, json_extract_string(txt, '$.id') AS payload_id
FROM ({DECODED_MESSAGES_SQL})
WHERE is_object AND NOT coalesce(json_extract_string(txt, '$.id') = try(decode(key)), false)
"""

TOPIC_LATEST_PER_KEY_SQL = """
SELECT key, arg_max_null(value, ("timestamp", "partition", "offset")) AS value,
       arg_max("partition", ("timestamp", "partition", "offset")) AS "partition",
       arg_max("offset", ("timestamp", "partition", "offset")) AS "offset",
       max("timestamp") AS "timestamp", CAST(count(*) AS BIGINT) AS messages
FROM listing_messages GROUP BY key
"""

TOPIC_RESENDS_SQL = """
SELECT m."partition", m."offset", max(e."offset") AS original_offset,
       arg_max(CAST((epoch_us(m."timestamp") - epoch_us(e."timestamp")) // 1000 AS BIGINT), e."offset") AS lag_ms
FROM listing_messages m JOIN listing_messages e
  ON e."partition" = m."partition" AND e.key IS NOT DISTINCT FROM m.key AND e.value = m.value
 AND e."offset" < m."offset"
 AND epoch_us(m."timestamp") - epoch_us(e."timestamp") BETWEEN 0 AND 600000000
WHERE m.value IS NOT NULL
GROUP BY m."partition", m."offset"
"""

WITHOUT_RESENDS_SQL = f"""
SELECT "partition", "offset", key, value FROM listing_messages
WHERE ("partition", "offset") NOT IN (SELECT ("partition", "offset") FROM ({TOPIC_RESENDS_SQL}))
"""


def ingest_lag(bronze: DataFrame, messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC hour of landing: how long bronze deliveries took from the topic.

    Each bronze row is matched to the latest topic message with the same
    payload text stamped at or before its landing (an as-of join). Both
    sides are put in one stream ordered by time per payload, and the
    bucketed ordered scan carries the last message time forward, so no pair
    of rows is ever joined. Lags are summarized with a mergeable sketch.
    """
    msgs = decoded(messages).where(F.col("text").isNotNull()).select(
        F.col("text").alias("payload"), F.col("timestamp").alias("t"), F.lit(0).alias("side")
    )
    rows = bronze.select(F.col("json_str").alias("payload"), F.col("ts_ingestion").alias("t"), F.lit(1).alias("side"))
    both = msgs.unionByName(rows)
    carried = with_last_seen(
        both, ["payload"], ["t", "side"], F.when(F.col("side") == 0, F.col("t")), "message_t", day_bucket("t")
    )
    landed = carried.where(F.col("side") == 1)
    lag_s = (F.unix_micros("t") - F.unix_micros("message_t")) / F.lit(1_000_000.0)
    q = F.percentile_approx(lag_s, [0.5, 0.95], accuracy)
    out = landed.groupBy(F.date_trunc("hour", "t").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count("message_t").alias("matched"),
        q.alias("q"),
        F.max(lag_s).alias("lag_max_s"),
    )
    return out.select(
        "hour_start", "deliveries", "matched", F.col("q")[0].alias("lag_p50_s"), F.col("q")[1].alias("lag_p95_s"), "lag_max_s"
    )


INGEST_LAG_EXACT_SQL = """
WITH m AS (SELECT try(decode(value)) AS payload, "timestamp" AS t FROM listing_messages),
b AS (SELECT json_str AS payload, ts_ingestion AS t FROM listing_envelopes),
j AS (SELECT b.t, b.t - m.t AS lag, m.t AS mt FROM b ASOF LEFT JOIN m ON b.payload = m.payload AND b.t >= m.t)
SELECT date_trunc('hour', t) AS hour_start, CAST(count(*) AS BIGINT) AS deliveries, CAST(count(mt) AS BIGINT) AS matched,
       max(epoch_us(t) - epoch_us(mt)) / 1e6 AS lag_max_s
FROM j GROUP BY 1
"""

KEYED_MESSAGES_SQL = """
SELECT coalesce(json_extract_string(json_str, '$.id'), '') AS key, json_str AS value, ts_ingestion
FROM listing_envelopes
WHERE CASE WHEN json_valid(json_str) THEN json_type(json_str) = 'OBJECT' ELSE false END
"""
