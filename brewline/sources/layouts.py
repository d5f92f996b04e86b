"""Alternative physical layouts of bronze and silver, and load replay.

* Bronze by ingestion date and hourly load, so one load can be read (by
  partition pruning) and replayed alone.
* Silver by state and brewery type.
* Bronze as append-only JSON Lines with microsecond ISO stamps.
* Silver by daily load: each load is its own sub-folder (state is a column,
  sorted within files), so replaying a load replaces all of that load,
  including states the replay no longer produces, and nothing else.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewline.operators.curation import silver_rows
from brewline.schemas import SILVER_COLUMNS, SILVER_SCHEMA
from brewline.sources import tables

log = logging.getLogger("brewline")

BRONZE_BY_LOAD_SCHEMA = T.StructType(
    [
        T.StructField("json_str", T.StringType(), True),
        T.StructField("ts_ingestion", T.TimestampType(), True),
        T.StructField("ingest_date", T.DateType(), True),
        T.StructField("load_id", T.StringType(), True),
    ]
)


def hourly_load_id(ts: str | Column = "ts_ingestion") -> Column:
    """Load of a bronze row: the UTC hour of its stamp as ``yyyyMMddHH``."""
    return F.date_format(ts, "yyyyMMddHH")


def daily_load_id(ts: str | Column = "ts_ingestion") -> Column:
    """Load of a bronze row: the UTC date of its stamp as ``yyyy-MM-dd``."""
    return F.date_format(ts, "yyyy-MM-dd")


def write_bronze_by_load(bronze: DataFrame, path: str, mode: str = "append") -> None:
    """Lay bronze out by ``ingest_date`` and hourly ``load_id``."""
    d = bronze.select(
        "json_str", "ts_ingestion", F.to_date("ts_ingestion").alias("ingest_date"), hourly_load_id().alias("load_id")
    )
    tables.write_partitioned(d, path, ("ingest_date", "load_id"), mode)


def read_bronze_by_load(spark: SparkSession, path: str, dates: list[dt.date] | None = None) -> DataFrame:
    """Bronze laid out by load; with ``dates`` only those date folders are read."""
    df = spark.read.schema(BRONZE_BY_LOAD_SCHEMA).parquet(path)
    if dates is not None:
        df = df.where(F.col("ingest_date").isin(*dates))
    return df


def write_silver_by_location_category(silver: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Lay silver out by state, then brewery type."""
    tables.write_partitioned(silver.select(*SILVER_COLUMNS), path, ("state", "brewery_type"), mode)


def read_silver_by_location_category(spark: SparkSession, path: str) -> DataFrame:
    """Silver laid out by state and type, read back with the silver schema.

    An empty or NULL partition value comes back NULL: with two partition
    columns the empty state cannot be told from a NULL one.
    """
    return spark.read.schema(SILVER_SCHEMA).parquet(path).select(*SILVER_COLUMNS)


def append_jsonl(bronze: DataFrame, path: str) -> None:
    """Append bronze envelopes as JSON Lines files (existing files untouched)."""
    tables.append_bronze_jsonl(bronze, path)


def read_jsonl_text_stamps(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines bronze with the stamp as written and as parsed.

    Stamps are accepted with and without a fraction.
    """
    raw = spark.read.schema("json_str string, ts_ingestion string").json(path)
    text = F.col("ts_ingestion")
    parsed = F.coalesce(
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSS")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss")),
    )
    return raw.select("json_str", text.alias("ts_text"), parsed.alias("ts_ingestion"))


SILVER_BY_LOAD_SCHEMA = T.StructType(list(SILVER_SCHEMA.fields) + [T.StructField("load_id", T.StringType(), True)])


def load_path(silver_path: str, load_id: str) -> str:
    """Folder of one daily load inside silver laid out by load."""
    return f"{silver_path.rstrip('/')}/load_id={load_id}"


def _write_load(rows: DataFrame, path: str) -> None:
    """Replace one load folder: rows rebalanced, sorted by state within files."""
    rows.hint("rebalance").sortWithinPartitions("state").write.mode("overwrite").parquet(path)


def write_silver_loads(bronze: DataFrame, silver_path: str, load_ids: list[str], clock: dt.datetime | None = None) -> dict[str, int]:
    """(Re)build silver for each daily load in ``load_ids`` from ``bronze``.

    Each load's folder is overwritten as a whole, so a state that a replay no
    longer produces leaves no rows behind. Other loads' folders are not
    touched. Inside a folder rows are sorted by state, so Parquet row-group
    statistics let a state filter skip most of a load. Returns the rows
    written per load.
    """
    clock = clock or dt.datetime.now(dt.timezone.utc)
    written = {}
    for load_id in load_ids:
        day = dt.date.fromisoformat(load_id)
        lo = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
        hi = lo + dt.timedelta(days=1)
        ts = F.col("ts_ingestion")
        part = bronze.where((ts >= F.lit(lo)) & (ts < F.lit(hi)))
        rows = silver_rows(part, clock)
        if rows.isEmpty():
            # the load now produces nothing: replace its folder with an empty one
            _write_load(rows, load_path(silver_path, load_id))
            written[load_id] = 0
            continue
        obs = Observation(f"load_{load_id.replace('-', '_')}")
        _write_load(rows.observe(obs, F.count(F.lit(1)).alias("rows")), load_path(silver_path, load_id))
        written[load_id] = obs.get["rows"]
        log.info("silver load %s: wrote %d rows", load_id, written[load_id])
    return written


def build_silver_loads(bronze: DataFrame, silver_path: str, clock: dt.datetime | None = None) -> None:
    """Write silver for every daily load of ``bronze`` in one job, one folder per load."""
    clock = clock or dt.datetime.now(dt.timezone.utc)
    rows = silver_rows(bronze, clock).withColumn("load_id", daily_load_id())
    rows.hint("rebalance", "load_id").sortWithinPartitions("load_id", "state").write.mode("overwrite").partitionBy(
        "load_id"
    ).parquet(silver_path)


def read_silver_loads(spark: SparkSession, silver_path: str, load_ids: list[str] | None = None) -> DataFrame:
    """Silver laid out by load, with ``load_id``; optionally only some loads."""
    df = spark.read.schema(SILVER_BY_LOAD_SCHEMA).parquet(silver_path)
    if load_ids is not None:
        df = df.where(F.col("load_id").isin(*load_ids))
    return df.select(*[f.name for f in SILVER_BY_LOAD_SCHEMA.fields])


def replay_loads(bronze: DataFrame, silver_path: str, load_ids: list[str], clock: dt.datetime | None = None) -> dict[str, int]:
    """Reprocess the chosen daily loads of silver from bronze.

    Only bronze rows of the chosen days are read (the day bounds reach the
    scan as pushed filters, or prune date folders of bronze laid out by
    load); only the chosen loads' folders are replaced. Replaying twice
    gives the same rows.
    """
    return write_silver_loads(bronze, silver_path, load_ids, clock)


BRONZE_BY_LOAD_SQL = """
SELECT json_str, ts_ingestion, CAST(ts_ingestion AS DATE) AS ingest_date, strftime(ts_ingestion, '%Y%m%d%H') AS load_id
FROM listing_envelopes
"""

BRONZE_JSONL_SQL = """
SELECT json_str, strftime(ts_ingestion, '%Y-%m-%dT%H:%M:%S.%f') AS ts_text, ts_ingestion FROM listing_envelopes
"""
