"""Bronze-to-silver operators: parse, require a state, stamp, and cursor logic.

Each takes and returns a DataFrame and works on batch and streaming input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewline.functions.payload import parse_payload, payload_columns
from brewline.schemas import PAYLOAD_FIELDS, SILVER_COLUMNS


def parse_envelopes(bronze: DataFrame, keep: tuple[str, ...] = ("ts_ingestion",)) -> DataFrame:
    """Envelopes to the twelve payload fields, keeping the envelope stamp.

    Raises on a name clash between payload fields and kept columns, since a
    duplicated column would make later filters ambiguous and writes fail.
    """
    clash = set(keep) & set(PAYLOAD_FIELDS)
    if clash:
        raise ValueError(f"kept columns clash with payload fields: {sorted(clash)}")
    parsed = bronze.select(parse_payload("json_str").alias("_payload"), *keep)
    return parsed.select(*payload_columns("_payload"), *keep)


def require_not_null(df: DataFrame, cols: tuple[str, ...] = ("state",)) -> DataFrame:
    """Drop rows with a NULL in any of ``cols``; the empty string passes."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def audit_columns(df: DataFrame, clock: dt.datetime | Column | None = None) -> DataFrame:
    """Add ``created_at`` and ``updated_at``, both the run's start time.

    ``clock`` is the run's start as a datetime (or a column); by default the
    query's ``current_timestamp()``, which Spark folds to one value per query.
    """
    if clock is None:
        ts = F.current_timestamp()
    elif isinstance(clock, Column):
        ts = clock
    else:
        ts = F.lit(clock).cast("timestamp")
    return df.withColumns({"created_at": ts, "updated_at": ts})


def newer_than(df: DataFrame, mark, ts_col: str = "ts_ingestion") -> DataFrame:
    """Rows stamped strictly after ``mark``; all rows when there is no mark.

    ``mark`` is a timestamp column expression or a datetime; as a literal the
    bound reaches the file scan as a pushed filter.
    """
    if mark is None:
        return df
    bound = mark if isinstance(mark, Column) else F.lit(mark).cast("timestamp")
    return df.where(F.col(ts_col) > bound)


def parse_with_state(
    bronze: DataFrame, keep: tuple[str, ...] = ("ts_ingestion",), fields: tuple[str, ...] = PAYLOAD_FIELDS
) -> DataFrame:
    """Parsed payload fields of bronze rows whose state is not NULL.

    The state rule is applied inside one generator expression (a one-element
    array filtered by the rule, then exploded), so each payload is parsed
    once: a plain filter on a parsed field would be pushed below the parse
    by the optimizer and parse every payload a second time. ``fields``
    limits the parse to the payload fields a report needs (the state is
    always read), which the optimizer cannot do through the generator.
    """
    wanted = tuple(f for f in PAYLOAD_FIELDS if f in fields or f == "state")
    schema = T.StructType([T.StructField(f, T.StringType(), True) for f in wanted])
    payload = parse_payload("json_str", schema)
    kept = F.filter(F.array(payload), lambda p: p.getField("state").isNotNull())
    rows = bronze.select(*keep, F.explode(kept).alias("_payload"))
    return rows.select(*payload_columns("_payload", [f for f in wanted if f in fields]), *keep)


def silver_rows(bronze: DataFrame, clock: dt.datetime | Column | None = None) -> DataFrame:
    """Curated silver rows of bronze envelopes, in silver column order.

    One row per bronze row whose parsed state is not NULL; repeated bronze
    rows stay repeated, since silver counts deliveries.
    """
    return audit_columns(parse_with_state(bronze), clock).select(*SILVER_COLUMNS)


def parsed_silver(bronze: DataFrame, fields: tuple[str, ...] = PAYLOAD_FIELDS) -> DataFrame:
    """Silver rows without audit columns: payload ``fields`` and ``ts_ingestion``."""
    return parse_with_state(bronze, fields=fields)


def high_water_mark(silver: DataFrame, ts_col: str = "ts_ingestion") -> DataFrame:
    """One row: the greatest stamp in silver (NULL for an empty table)."""
    return silver.agg(F.max(ts_col).alias("mark"))


# DuckDB view of silver rows, used by the reference SQL below: the twelve
# fields of each bronze row that is one JSON object with a non-NULL state.
SILVER_ROWS_SQL = """
WITH obj AS (
  SELECT json_str, ts_ingestion,
         CASE WHEN json_valid(json_str) THEN CASE WHEN json_type(json_str) = 'OBJECT' THEN json_str END END AS j
  FROM listing_envelopes)
SELECT json_extract_string(j, '$.id') AS id, json_extract_string(j, '$.name') AS name,
       json_extract_string(j, '$.brewery_type') AS brewery_type, json_extract_string(j, '$.street') AS street,
       json_extract_string(j, '$.city') AS city, json_extract_string(j, '$.state') AS state,
       json_extract_string(j, '$.postal_code') AS postal_code, json_extract_string(j, '$.country') AS country,
       json_extract_string(j, '$.longitude') AS longitude, json_extract_string(j, '$.latitude') AS latitude,
       json_extract_string(j, '$.phone') AS phone, json_extract_string(j, '$.website_url') AS website_url,
       ts_ingestion
FROM obj WHERE json_extract_string(j, '$.state') IS NOT NULL
"""
