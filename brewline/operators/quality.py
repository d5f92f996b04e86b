"""Data-quality reports over bronze envelopes and silver rows.

Every bronze row gets exactly one outcome (empty, malformed, missing_state
or kept) by the same rule the silver load applies, so the outcome counts add
up to the bronze total and ``kept`` equals the silver row count. The other
reports profile payload keys, coordinates, blanks, spellings and repeated
deliveries. All are single-pass, map-side combined aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewline.functions import cleaning
from brewline.functions.payload import OUTCOME_KEPT, is_object, json_type, parse_payload, quality_outcome
from brewline.operators.curation import SILVER_ROWS_SQL, parse_envelopes
from brewline.schemas import PAYLOAD_FIELDS

def with_outcome(bronze: DataFrame) -> DataFrame:
    """Bronze rows with their quality ``outcome``."""
    return bronze.withColumn("outcome", quality_outcome("json_str"))


def quality_report(bronze: DataFrame) -> DataFrame:
    """Bronze rows per quality outcome."""
    return with_outcome(bronze).groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"))


QUALITY_REPORT_SQL = """
SELECT outcome, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT CASE WHEN json_str IS NULL OR trim(json_str, ' \t\n\r') = '' THEN 'empty'
              WHEN NOT coalesce(json_valid(json_str), false) THEN 'malformed'
              WHEN json_type(json_str) <> 'OBJECT' THEN 'malformed'
              WHEN json_extract_string(json_str, '$.state') IS NULL THEN 'missing_state'
              ELSE 'kept' END AS outcome
  FROM listing_envelopes) GROUP BY outcome
"""


def quarantine(bronze: DataFrame) -> DataFrame:
    """Bronze rows that cannot enter silver, with the reason."""
    q = with_outcome(bronze).where(F.col("outcome") != OUTCOME_KEPT)
    return q.select("json_str", "ts_ingestion", F.col("outcome").alias("reason"))


def payload_field_profile(bronze: DataFrame) -> DataFrame:
    """Per top-level payload key and JSON type: how many objects carry it."""
    bronze.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    objects = bronze.where(is_object("json_str")).select(F.try_parse_json("json_str").alias("v"))
    entries = objects.select(F.explode(F.col("v").cast("map<string,variant>")).alias("field", "value"))
    out = entries.groupBy("field", json_type("value").alias("json_type")).agg(F.count(F.lit(1)).alias("rows"))
    return out.withColumn("expected", F.col("field").isin(*PAYLOAD_FIELDS))


def coordinate_problems(silver: DataFrame) -> DataFrame:
    """Per state: rows with missing, unparseable or out-of-range coordinates."""
    lon, lat = F.col("longitude"), F.col("latitude")

    def blank(c):
        return c.isNull() | (cleaning.squish(c) == F.lit(""))

    lon_n, lat_n = cleaning.parse_number(lon), cleaning.parse_number(lat)
    missing = blank(lon) | blank(lat)
    unparseable = ~missing & (lon_n.isNull() | lat_n.isNull())
    out_of_range = (
        ~missing
        & ~unparseable
        & (~lon_n.between(*cleaning.LONGITUDE_RANGE) | ~lat_n.between(*cleaning.LATITUDE_RANGE))
    )
    return silver.groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(missing).alias("missing"),
        F.count_if(unparseable).alias("unparseable"),
        F.count_if(out_of_range).alias("out_of_range"),
    )


def null_rate_by_field(silver: DataFrame) -> DataFrame:
    """Per payload field: NULL rows, blank rows and their share of all rows.

    One aggregate pass computes all counters; ``stack`` then turns the one
    result row into a row per field.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in PAYLOAD_FIELDS:
        c = F.col(f)
        aggs.append(F.count_if(c.isNull()).alias(f"n_{f}"))
        aggs.append(F.count_if(c.isNotNull() & (cleaning.squish(c) == F.lit(""))).alias(f"b_{f}"))
    wide = silver.agg(*aggs)
    pairs = ", ".join(f"'{f}', n_{f}, b_{f}" for f in PAYLOAD_FIELDS)
    long = wide.selectExpr("rows", f"stack({len(PAYLOAD_FIELDS)}, {pairs}) AS (field, null_rows, blank_rows)")
    share = F.try_divide(F.col("null_rows") + F.col("blank_rows"), F.col("rows"))
    return long.select("field", "rows", "null_rows", "blank_rows", share.alias("null_share"))


def state_spelling_variants(silver: DataFrame) -> DataFrame:
    """Raw state spellings that share a normal form (case and spaces ignored)."""
    s = silver.select(cleaning.normal_form("state").alias("normal"), F.col("state").alias("raw"))
    s = s.where(F.col("normal") != F.lit(""))
    per_raw = s.groupBy("normal", "raw").agg(F.count(F.lit(1)).alias("rows"))
    spellings = per_raw.groupBy("normal").agg(F.count(F.lit(1)).alias("spellings"))
    return per_raw.join(spellings.where(F.col("spellings") >= 2), "normal").select("normal", "raw", "rows")


def bronze_distinct(bronze: DataFrame) -> DataFrame:
    """One row per distinct (json_str, ts_ingestion) with its number of copies."""
    return bronze.groupBy("json_str", "ts_ingestion").agg(F.count(F.lit(1)).alias("copies"))


BRONZE_DISTINCT_SQL = """
SELECT json_str, ts_ingestion, CAST(count(*) AS BIGINT) AS copies
FROM listing_envelopes GROUP BY json_str, ts_ingestion
"""


def redelivery_report(bronze: DataFrame) -> DataFrame:
    """Per UTC day: rows, exact repeats, payloads seen before and distinct ids.

    Bronze is first collapsed to distinct (payload, stamp) pairs with their
    copy counts; the first stamp of each payload is a grouped minimum over
    those pairs, joined back on the payload text.
    """
    pairs = bronze.groupBy("json_str", "ts_ingestion").agg(F.count(F.lit(1)).alias("copies"))
    first = pairs.where(F.col("json_str").isNotNull()).groupBy("json_str").agg(F.min("ts_ingestion").alias("first_ts"))
    marked = pairs.join(first, "json_str", "left")
    seen = F.col("json_str").isNotNull() & (F.col("ts_ingestion") > F.col("first_ts"))
    per_day = marked.groupBy(F.to_date("ts_ingestion").alias("ingest_date")).agg(
        F.sum("copies").alias("rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("exact_repeats"),
        F.coalesce(F.sum(F.when(seen, F.col("copies"))), F.lit(0)).cast("bigint").alias("seen_before"),
    )
    parsed_id = parse_payload("json_str", "id string").getField("id")
    ids = bronze.select(
        F.to_date("ts_ingestion").alias("ingest_date"),
        F.explode(F.filter(F.array(parsed_id), lambda i: i.isNotNull())).alias("id"),
    )
    id_counts = ids.groupBy("ingest_date").agg(F.count_distinct("id").alias("distinct_ids"))
    out = per_day.join(id_counts, "ingest_date", "left")
    return out.select(
        "ingest_date",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("exact_repeats").cast("bigint").alias("exact_repeats"),
        "seen_before",
        F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids"),
    )


def daily_ingest_volume(bronze: DataFrame) -> DataFrame:
    """Per UTC day: bronze rows, silver rows and distinct silver ids."""
    p = parse_envelopes(bronze, keep=("ts_ingestion",)).select("id", "state", "ts_ingestion")
    kept = F.col("state").isNotNull()
    return p.groupBy(F.to_date("ts_ingestion").alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(kept).alias("silver_rows"),
        F.count_distinct(F.when(kept, F.col("id"))).alias("distinct_ids"),
    )


DAILY_INGEST_VOLUME_SQL = f"""
WITH s AS ({SILVER_ROWS_SQL})
SELECT b.ingest_date, b.rows, coalesce(s.silver_rows, 0) AS silver_rows, coalesce(s.distinct_ids, 0) AS distinct_ids
FROM (SELECT CAST(ts_ingestion AS DATE) AS ingest_date, CAST(count(*) AS BIGINT) AS rows
      FROM listing_envelopes GROUP BY 1) b
LEFT JOIN (SELECT CAST(ts_ingestion AS DATE) AS ingest_date, CAST(count(*) AS BIGINT) AS silver_rows,
                  CAST(count(DISTINCT id) AS BIGINT) AS distinct_ids
           FROM s GROUP BY 1) s USING (ingest_date)
"""


OUTCOME_SQL = """
CASE WHEN json_str IS NULL OR trim(json_str, ' \t\n\r') = '' THEN 'empty'
     WHEN NOT coalesce(json_valid(json_str), false) THEN 'malformed'
     WHEN json_type(json_str) <> 'OBJECT' THEN 'malformed'
     WHEN json_extract_string(json_str, '$.state') IS NULL THEN 'missing_state'
     ELSE 'kept' END
"""

BRONZE_QUARANTINE_SQL = f"""
SELECT json_str, ts_ingestion, reason FROM (SELECT json_str, ts_ingestion, {OUTCOME_SQL} AS reason FROM listing_envelopes)
WHERE reason <> 'kept'
"""

STATE_SPELLING_VARIANTS_SQL = f"""
WITH s AS ({SILVER_ROWS_SQL}),
n AS (SELECT lower(trim(regexp_replace(state, '\\s+', ' ', 'g'))) AS normal, state AS raw FROM s),
g AS (SELECT normal, raw, CAST(count(*) AS BIGINT) AS rows FROM n WHERE normal <> '' GROUP BY normal, raw)
SELECT normal, raw, rows FROM g WHERE normal IN (SELECT normal FROM g GROUP BY normal HAVING count(*) >= 2)
"""

REDELIVERY_REPORT_SQL = f"""
WITH b AS (SELECT *, CAST(ts_ingestion AS DATE) AS d,
                  CASE WHEN json_valid(json_str) THEN CASE WHEN json_type(json_str) = 'OBJECT'
                       THEN json_extract_string(json_str, '$.id') END END AS pid
           FROM listing_envelopes),
f AS (SELECT json_str, min(ts_ingestion) AS first_ts FROM b WHERE json_str IS NOT NULL GROUP BY json_str)
SELECT b.d AS ingest_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(DISTINCT (b.json_str, b.ts_ingestion)) AS BIGINT) AS exact_repeats,
       CAST(count(*) FILTER (WHERE b.json_str IS NOT NULL AND b.ts_ingestion > f.first_ts) AS BIGINT) AS seen_before,
       CAST(count(DISTINCT pid) AS BIGINT) AS distinct_ids
FROM b LEFT JOIN f ON b.json_str = f.json_str GROUP BY b.d
"""

def _null_rate_sql(field: str) -> str:
    blank = f"{field} IS NOT NULL AND regexp_replace({field}, '\\s', '', 'g') = ''"
    return (
        f"SELECT '{field}' AS field, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(*) FILTER (WHERE {field} IS NULL) AS BIGINT) AS null_rows, "
        f"CAST(count(*) FILTER (WHERE {blank}) AS BIGINT) AS blank_rows, "
        f"(count(*) FILTER (WHERE {field} IS NULL) + count(*) FILTER (WHERE {blank})) / count(*) AS null_share FROM s"
    )


NULL_RATE_BY_FIELD_SQL = f"WITH s AS ({SILVER_ROWS_SQL})\n" + "\nUNION ALL\n".join(_null_rate_sql(f) for f in PAYLOAD_FIELDS)


COORDINATE_PROBLEMS_SQL = f"""
WITH s AS ({SILVER_ROWS_SQL}),
c AS (SELECT state, longitude, latitude,
             regexp_replace(coalesce(longitude, ''), '^\\s+|\\s+$', '', 'g') AS tlo,
             regexp_replace(coalesce(latitude, ''), '^\\s+|\\s+$', '', 'g') AS tla FROM s),
d AS (SELECT state, (longitude IS NULL OR tlo = '' OR latitude IS NULL OR tla = '') AS missing,
             CASE WHEN regexp_full_match(tlo, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(tlo AS DOUBLE) END AS lo,
             CASE WHEN regexp_full_match(tla, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(tla AS DOUBLE) END AS la
      FROM c),
e AS (SELECT state, missing,
             NOT missing AND (lo IS NULL OR NOT isfinite(lo) OR la IS NULL OR NOT isfinite(la)) AS unparseable,
             lo, la FROM d)
SELECT state, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE missing) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE unparseable) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE NOT missing AND NOT unparseable
                             AND (lo NOT BETWEEN -180 AND 180 OR la NOT BETWEEN -90 AND 90)) AS BIGINT) AS out_of_range
FROM e GROUP BY state
"""


PAYLOAD_FIELD_PROFILE_SQL = f"""
WITH o AS (SELECT json_str FROM listing_envelopes
           WHERE CASE WHEN json_valid(json_str) THEN json_type(json_str) = 'OBJECT' ELSE false END),
k AS (SELECT json_str, unnest(json_keys(json_str)) AS field FROM o),
t AS (SELECT field, json_type(json_str, '$."' || replace(field, '"', '\\"') || '"') AS jt FROM k)
SELECT field,
       CASE jt WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
               WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
       CAST(count(*) AS BIGINT) AS rows,
       field IN ({", ".join(f"'{f}'" for f in PAYLOAD_FIELDS)}) AS expected
FROM t GROUP BY 1, 2
"""
