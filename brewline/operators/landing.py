"""Messages of a topic that never reached bronze, found and landed exactly once.

Bronze keeps no offsets, so messages and landed rows are matched by text and
time: each landed row stands for the oldest message with its text that was sent
by then and has no row yet. What is left over at the end are the newest
messages of a text, as many as the longest backlog that no row has worked off.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewline.functions.payload import utf8_text
from brewline.session import pin_utc
from brewline.sources.commits import CommittedTable

MISSED = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("sent_at", T.TimestampType()), T.StructField("json_str", T.StringType())])
_REPAIRED = T.StructType([*MISSED.fields, T.StructField("ts_ingestion", T.TimestampType(), True)])


def missed_messages(messages: DataFrame, bronze: DataFrame) -> DataFrame:
    """Messages with a valid text that no bronze row (json_str, ts_ingestion) accounts for.

    The backlog of a text is counted day by day and carried on by one summary
    row a day, so a text that is sent very often does not load a single task.
    """
    sent = messages.select("topic", "partition", "offset", F.col("timestamp").alias("sent_at"), utf8_text("value").alias("json_str")).where("json_str IS NOT NULL")
    landed = bronze.where("json_str IS NOT NULL").select(F.sha2("json_str", 256).alias("digest"), F.col("ts_ingestion").alias("at"), F.lit(-1).alias("step"))
    events = sent.select("*", F.sha2("json_str", 256).alias("digest"), F.col("sent_at").alias("at"), F.lit(1).alias("step")).unionByName(landed, allowMissingColumns=True)

    day = Window.partitionBy("digest", "day")
    so_far = day.orderBy("at", F.col("step").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    newest = day.orderBy(F.col("step").desc(), *(F.col(c).desc() for c in ("at", "topic", "partition", "offset")))
    placed = events.withColumn("day", F.to_date("at")).withColumns({"backlog": F.sum("step").over(so_far), "newer": F.row_number().over(newest)})

    days = placed.groupBy("digest", "day").agg(F.sum("step").alias("change"), F.min("backlog").alias("low"), F.count_if(F.col("step") == 1).alias("sent"))
    text = Window.partitionBy("digest")
    before, after = (text.orderBy("day").rowsBetween(*span) for span in ((Window.unboundedPreceding, -1), (1, Window.unboundedFollowing)))
    days = days.withColumns({
        "least": F.col("low") + F.coalesce(F.sum("change").over(before), F.lit(0)), "later": F.coalesce(F.sum("sent").over(after), F.lit(0)),
        "end": F.sum("change").over(text)})
    left = days.withColumn("left", F.col("end") - F.least(F.lit(0), F.min("least").over(text)) - F.col("later")).where("left > 0")
    return placed.where("step = 1").join(left.select("digest", "day", "left"), ["digest", "day"]).where("newer <= left").select(*MISSED.fieldNames())


def land_missed(spark: SparkSession, messages: DataFrame, bronze: DataFrame, path: str, clock: dt.datetime | None = None) -> DataFrame:
    """Land the missed messages in the table at ``path``, which belongs to bronze, and return them.

    They are stamped with their new arrival time and become visible at once, so
    a run that stops halfway can be repeated. A second run finds none.
    """
    pin_utc(spark)
    table = CommittedTable(spark, path)
    known = bronze.select("json_str", "ts_ingestion").unionByName(table.read(_REPAIRED).select("json_str", "ts_ingestion"))
    batch, last = table.new_batch(), table.last()
    now = F.lit(clock) if clock else F.current_timestamp()
    missed_messages(messages, known).withColumn("ts_ingestion", F.greatest(now, "sent_at")).write.parquet(table.folder(batch))
    table.commit(last["seq"] + 1 if last else 0, batch)
    return table.read(_REPAIRED).where(F.col("batch") == batch).select(*MISSED.fieldNames())
