"""Readers and writers of the pipeline's layers.

Bronze may be the landed Parquet table or JSON Lines files; silver is Parquet
partitioned by state; gold is unpartitioned Parquet, a new version on each run.
Readers always pass a schema, so partition values such as ``01`` stay text.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from brewline.schemas import ENVELOPE_SCHEMA, GOLD_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from brewline.sources.commits import CommittedTable

log = logging.getLogger("brewline")

# Stamp format of JSON Lines bronze: ISO-8601 with six fraction digits.
JSONL_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Stamp format accepted when reading JSON Lines bronze: the fraction is optional.
JSONL_TIMESTAMP_READ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def read_bronze(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Bronze envelopes ``(json_str, ts_ingestion)`` read with the fixed schema."""
    reader = spark.read.schema(ENVELOPE_SCHEMA)
    if fmt == "json":
        reader = reader.option("timestampFormat", JSONL_TIMESTAMP_READ_FORMAT).option("encoding", "UTF-8")
    return reader.format(fmt).load(path)


def append_bronze_jsonl(df: DataFrame, path: str) -> None:
    """Append envelopes as UTF-8 JSON Lines with microsecond stamps.

    Each append adds new files; existing files are never rewritten, so a
    file stream over the folder sees every file once.
    """
    (
        df.select("json_str", "ts_ingestion")
        .write.mode("append")
        .option("timestampFormat", JSONL_TIMESTAMP_FORMAT)
        .option("ignoreNullFields", "false")
        .option("encoding", "UTF-8")
        .json(path)
    )


def write_partitioned(df: DataFrame, path: str, partition_by: tuple[str, ...], mode: str) -> None:
    """Write Parquet partitioned by ``partition_by``.

    The rebalance hint lets adaptive execution split a hot partition value
    over several tasks and merge small ones, so a state holding a third of
    the rows neither stalls one task nor leaves thousands of tiny files.
    """
    df.hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by).parquet(path)


def write_silver(df: DataFrame, path: str, mode: str = "append", partition_by: tuple[str, ...] = ("state",)) -> None:
    """Write silver rows partitioned by state (append or overwrite)."""
    write_partitioned(df.select(*SILVER_COLUMNS), path, partition_by, mode)


def read_silver(spark: SparkSession, path: str, schema=SILVER_SCHEMA) -> DataFrame:
    """Read silver with its schema, in silver column order.

    Spark stores an empty partition value like NULL. The state rule keeps
    NULL states out of silver, so a NULL state read back is the empty string.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.withColumn("state", F.coalesce(F.col("state"), F.lit(""))).select(*[f.name for f in schema.fields])


def try_read_silver(spark: SparkSession, path: str, schema=SILVER_SCHEMA) -> DataFrame | None:
    """Silver at ``path``, or None when no table was ever written there.

    Only a missing folder means "first load"; any other read error (a
    corrupt footer, a permission problem) propagates, so a broken table is
    never mistaken for an empty one and loaded again in full.
    """
    try:
        df = read_silver(spark, path, schema)
        df.schema  # resolves the file listing now
        return df
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def silver_or_empty(spark: SparkSession, path: str) -> DataFrame:
    """Silver at ``path``; no rows when no load has written any."""
    silver = try_read_silver(spark, path)
    return spark.createDataFrame([], SILVER_SCHEMA).select(*SILVER_COLUMNS) if silver is None else silver


def write_gold(df: DataFrame, path: str) -> None:
    """Replace the unpartitioned gold table.

    The new version is written beside the old one, which readers see until the
    new one is complete.
    """
    versions = CommittedTable(df.sparkSession, path)
    last, batch = versions.last(), versions.new_batch()
    df.write.parquet(versions.folder(batch))
    versions.commit(last["seq"] + 1 if last else 0, batch)


_GOLD_READ_SCHEMA = T.StructType(list(GOLD_SCHEMA.fields) + [T.StructField("position", T.IntegerType(), True)])


def try_read_gold(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest version of gold at ``path``, or None when none was ever written there."""
    versions = CommittedTable(spark, path)
    last = versions.last()
    return spark.read.schema(_GOLD_READ_SCHEMA).parquet(versions.folder(last["batch"])) if last else None


def gold_or_empty(spark: SparkSession, path: str) -> DataFrame:
    """Gold at ``path``; no rows when none was ever written."""
    gold = try_read_gold(spark, path)
    return spark.createDataFrame([], _GOLD_READ_SCHEMA) if gold is None else gold
