"""Per-listing views of silver: latest delivery, history and change log.

Silver counts deliveries; a listing id is delivered many times and later
deliveries may change its fields. These operators collapse or trace those
deliveries per id. "Latest" always means the greatest ``ts_ingestion``, ties
going to the greatest payload by the tie fields compared as binary text with
NULL lowest. Collapsing is a grouped ``max_by``, which combines map-side, so
an id delivered very often does not load one task; history uses the
bucketed ordered scans of ``sequences``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewline.functions import cleaning
from brewline.operators import cube as cube_ops
from brewline.operators.curation import SILVER_ROWS_SQL
from brewline.operators.sequences import day_bucket, with_next, with_previous
from brewline.schemas import PAYLOAD_FIELDS, TIE_FIELDS

LATEST_ORDER = ["ts_ingestion", *TIE_FIELDS]


def latest_key() -> Column:
    """Ordering key of a delivery: stamp, then the tie fields."""
    return F.struct(*LATEST_ORDER)


def latest_per_id(silver: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per non-NULL id: its latest delivery's fields and ``ts_ingestion``.

    ``extra`` adds further per-id aggregates to the same grouping pass.
    """
    rows = silver.where(F.col("id").isNotNull())
    payload = F.struct(*[F.col(f) for f in PAYLOAD_FIELDS if f != "id"], "ts_ingestion")
    aggs = [F.max_by(payload, latest_key()).alias("_latest")]
    aggs += [v.alias(k) for k, v in (extra or {}).items()]
    out = rows.groupBy("id").agg(*aggs)
    return out.select("id", *[F.col("_latest")[f].alias(f) for f in TIE_FIELDS], F.col("_latest.ts_ingestion").alias("ts_ingestion"), *(extra or {}).keys())


def dedupe_latest(silver: DataFrame) -> DataFrame:
    """Latest delivery per id; rows with a NULL id are all kept.

    Those rows get a number of their own to be grouped by, so silver is read once.
    """
    own = F.when(F.col("id").isNull(), F.monotonically_increasing_id())
    latest = F.max_by(F.struct(*TIE_FIELDS, "ts_ingestion"), latest_key()).alias("_latest")
    out = silver.withColumn("_own", own).groupBy("id", "_own").agg(latest)
    return out.select("id", "_latest.*").select(*PAYLOAD_FIELDS, "ts_ingestion")


def deduped_cube(silver: DataFrame) -> DataFrame:
    """Gold cube counting each listing once, at its latest delivery."""
    return cube_ops.gold_cube(dedupe_latest(silver).select("brewery_type", "state"))


def distinct_listing_cube(silver: DataFrame) -> DataFrame:
    """Type-by-state cube of distinct ids and of deliveries."""
    rows = silver.where(F.col("id").isNotNull()).select("brewery_type", "state", "id")
    return rows.cube("brewery_type", "state").agg(
        F.grouping_id().alias("gid"),
        F.count_distinct("id").alias("listings"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def first_last_seen(silver: DataFrame) -> DataFrame:
    """Per id: first and last delivery, deliveries, payload versions and states."""
    rows = silver.where(F.col("id").isNotNull())
    return rows.groupBy("id").agg(
        F.min("ts_ingestion").alias("first_seen"),
        F.max("ts_ingestion").alias("last_seen"),
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct(F.struct(*TIE_FIELDS)).alias("versions"),
        F.count_distinct("state").alias("states"),
    )


def new_listings_daily(silver: DataFrame) -> DataFrame:
    """Ids first seen per UTC day, with the running total of ids."""
    firsts = silver.where(F.col("id").isNotNull()).groupBy("id").agg(F.min("ts_ingestion").alias("first_seen"))
    per_day = firsts.groupBy(F.to_date("first_seen").alias("day")).agg(F.count(F.lit(1)).alias("new_ids"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select("day", "new_ids", F.sum("new_ids").over(w).cast("bigint").alias("total_ids"))


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def version_starts(silver: DataFrame) -> DataFrame:
    """Deliveries that start a new payload version of their id.

    A delivery starts a version when it is the id's first or when any of the
    eleven non-id fields differs (NULL-safe) from the previous delivery's.
    Carries ``prev_<field>``: the previous version's values.
    """
    rows = silver.where(F.col("id").isNotNull()).select(*PAYLOAD_FIELDS, "ts_ingestion")
    d = with_previous(rows, ["id"], LATEST_ORDER, list(TIE_FIELDS) + ["ts_ingestion"], day_bucket("ts_ingestion"))
    changed = F.col("prev_ts_ingestion").isNull()
    for f in TIE_FIELDS:
        changed = changed | _differs(F.col(f), F.col("prev_" + f))
    first = F.col("prev_ts_ingestion").isNull()
    return d.where(changed).withColumn("is_first", first)


def listing_history_scd2(silver: DataFrame) -> DataFrame:
    """Validity intervals of each id's distinct payload versions."""
    starts = version_starts(silver).withColumnRenamed("ts_ingestion", "valid_from")
    order = ["valid_from", *TIE_FIELDS]
    d = with_next(starts, ["id"], order, ["valid_from"], day_bucket("valid_from"))
    return d.select(
        *PAYLOAD_FIELDS,
        "valid_from",
        F.col("next_valid_from").alias("valid_to"),
        F.col("next_valid_from").isNull().alias("is_current"),
    )


def listing_change_log(silver: DataFrame) -> DataFrame:
    """One row per field that changed between consecutive versions of an id."""
    starts = version_starts(silver).where(~F.col("is_first"))
    changes = F.array(
        *[
            F.struct(F.lit(f).alias("field"), F.col("prev_" + f).alias("old_value"), F.col(f).alias("new_value"))
            for f in TIE_FIELDS
        ]
    )
    exploded = starts.select("id", F.col("ts_ingestion").alias("changed_at"), F.explode(changes).alias("c"))
    out = exploded.where(_differs(F.col("c.old_value"), F.col("c.new_value")))
    return out.select("id", "changed_at", "c.field", "c.old_value", "c.new_value")


def type_transitions(silver: DataFrame) -> DataFrame:
    """Brewery-type changes between consecutive payload versions, per month and
    (from type, to type): how many changes and how many listings made them,
    e.g. venues moving from planning to open, or closing."""
    changes = listing_change_log(silver).where(F.col("field") == "brewery_type")
    return changes.groupBy(
        F.trunc("changed_at", "month").alias("month"),
        F.col("old_value").alias("from_type"),
        F.col("new_value").alias("to_type"),
    ).agg(F.count(F.lit(1)).alias("changes"), F.count_distinct("id").alias("listings"))


def merge_latest(current: DataFrame | None, batch: DataFrame | None, keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """Merge a batch of silver rows and rows merged before into one row per id (or other ``keys``).

    A stored row is replaced only by a later delivery (stamp, then the tie
    fields), so late rows never overwrite newer state; first and last seen
    and the delivery count accumulate. Batch rows and stored rows meet in
    one grouped pass (one shuffle, combined map-side). The merge is
    associative, so daily batches merged in any grouping give the same table.
    """
    parts = []
    if batch is not None:
        stamp = F.col("ts_ingestion")
        parts.append(batch.where(F.col("id").isNotNull()).select(
            *keys, F.struct(*TIE_FIELDS, "ts_ingestion").alias("latest"), stamp.alias("first_seen"), stamp.alias("last_seen"), F.lit(1).cast("bigint").alias("deliveries")))
    if current is not None:
        latest = F.struct(*TIE_FIELDS, F.col("last_seen").alias("ts_ingestion"))
        parts.append(current.select(*keys, latest.alias("latest"), "first_seen", "last_seen", "deliveries"))
    incoming = parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0]
    key = F.struct(F.col("latest.ts_ingestion"), *[F.col("latest")[f] for f in TIE_FIELDS])
    merged = incoming.groupBy(*keys).agg(
        F.max_by("latest", key).alias("latest"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("deliveries").cast("bigint").alias("deliveries"),
    )
    return merged.select(*keys, *[F.col("latest")[f].alias(f) for f in TIE_FIELDS], "first_seen", "last_seen", "deliveries")


FIRST_LAST_SEEN_SQL = f"""
WITH s AS ({SILVER_ROWS_SQL})
SELECT id, min(ts_ingestion) AS first_seen, max(ts_ingestion) AS last_seen, CAST(count(*) AS BIGINT) AS deliveries,
       CAST(count(DISTINCT (name, brewery_type, street, city, state, postal_code, country, longitude, latitude,
                            phone, website_url)) AS BIGINT) AS versions,
       CAST(count(DISTINCT state) AS BIGINT) AS states
FROM s WHERE id IS NOT NULL GROUP BY id
"""

LATEST_ORDER_SQL = (
    "ts_ingestion DESC, name DESC NULLS LAST, brewery_type DESC NULLS LAST, street DESC NULLS LAST, "
    "city DESC NULLS LAST, state DESC NULLS LAST, postal_code DESC NULLS LAST, country DESC NULLS LAST, "
    "longitude DESC NULLS LAST, latitude DESC NULLS LAST, phone DESC NULLS LAST, website_url DESC NULLS LAST"
)

DEDUPE_LATEST_SQL = f"""
WITH s AS ({SILVER_ROWS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {LATEST_ORDER_SQL}) AS rn FROM s WHERE id IS NOT NULL)
SELECT id, name, brewery_type, street, city, state, postal_code, country, longitude, latitude, phone, website_url,
       ts_ingestion FROM r WHERE rn = 1
UNION ALL
SELECT id, name, brewery_type, street, city, state, postal_code, country, longitude, latitude, phone, website_url,
       ts_ingestion FROM s WHERE id IS NULL
"""

DEDUPED_CUBE_SQL = f"""
WITH d AS ({DEDUPE_LATEST_SQL}),
c AS (SELECT brewery_type, state, CAST(count(*) AS BIGINT) AS brewery_count,
             CAST(grouping(brewery_type, state) AS BIGINT) AS gid
      FROM d GROUP BY CUBE (brewery_type, state) HAVING count(*) > 0)
SELECT *, CAST(row_number() OVER (ORDER BY brewery_type ASC NULLS FIRST, state ASC NULLS FIRST, gid DESC) AS INTEGER) AS position
FROM c
"""

DISTINCT_LISTING_CUBE_SQL = f"""
WITH s AS ({SILVER_ROWS_SQL})
SELECT brewery_type, state, CAST(grouping(brewery_type, state) AS BIGINT) AS gid,
       CAST(count(DISTINCT id) AS BIGINT) AS listings, CAST(count(*) AS BIGINT) AS deliveries
FROM s WHERE id IS NOT NULL GROUP BY CUBE (brewery_type, state) HAVING count(*) > 0
"""

NEW_LISTINGS_DAILY_SQL = f"""
WITH s AS ({SILVER_ROWS_SQL}),
f AS (SELECT id, min(ts_ingestion) AS first_seen FROM s WHERE id IS NOT NULL GROUP BY id),
d AS (SELECT CAST(first_seen AS DATE) AS day, CAST(count(*) AS BIGINT) AS new_ids FROM f GROUP BY 1)
SELECT day, new_ids, CAST(sum(new_ids) OVER (ORDER BY day) AS BIGINT) AS total_ids FROM d
"""

HISTORY_ORDER_SQL = (
    "ts_ingestion, name NULLS FIRST, brewery_type NULLS FIRST, street NULLS FIRST, city NULLS FIRST, "
    "state NULLS FIRST, postal_code NULLS FIRST, country NULLS FIRST, longitude NULLS FIRST, latitude NULLS FIRST, "
    "phone NULLS FIRST, website_url NULLS FIRST"
)

LISTING_HISTORY_SCD2_SQL = f"""
WITH s AS ({SILVER_ROWS_SQL}),
o AS (SELECT *, lag((name, brewery_type, street, city, state, postal_code, country, longitude, latitude, phone,
                     website_url)) OVER (PARTITION BY id ORDER BY {HISTORY_ORDER_SQL}) AS prev
      FROM s WHERE id IS NOT NULL),
v AS (SELECT * FROM o WHERE prev IS NULL OR prev IS DISTINCT FROM (name, brewery_type, street, city, state,
                     postal_code, country, longitude, latitude, phone, website_url))
SELECT id, name, brewery_type, street, city, state, postal_code, country, longitude, latitude, phone, website_url,
       ts_ingestion AS valid_from,
       lead(ts_ingestion) OVER (PARTITION BY id ORDER BY {HISTORY_ORDER_SQL}) AS valid_to,
       lead(ts_ingestion) OVER (PARTITION BY id ORDER BY {HISTORY_ORDER_SQL}) IS NULL AS is_current
FROM v
"""

LISTING_CHANGE_LOG_SQL = f"""
WITH s AS ({SILVER_ROWS_SQL}),
o AS (SELECT *, lag((name, brewery_type, street, city, state, postal_code, country, longitude, latitude, phone,
                     website_url)) OVER (PARTITION BY id ORDER BY {HISTORY_ORDER_SQL}) AS prev
      FROM s WHERE id IS NOT NULL),
v AS (SELECT * FROM o WHERE prev IS NOT NULL AND prev IS DISTINCT FROM (name, brewery_type, street, city, state,
                     postal_code, country, longitude, latitude, phone, website_url)),
c AS (SELECT id, ts_ingestion AS changed_at,
             unnest([{", ".join(f"{{'field': '{f}', 'old_value': prev[{i + 1}], 'new_value': {f}}}" for i, f in enumerate(TIE_FIELDS))}]) AS c
      FROM v)
SELECT id, changed_at, c.field AS field, c.old_value AS old_value, c.new_value AS new_value
FROM c WHERE c.old_value IS DISTINCT FROM c.new_value
"""

CURRENT_LISTINGS_SQL = f"""
WITH s AS ({SILVER_ROWS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {LATEST_ORDER_SQL}) AS rn,
             min(ts_ingestion) OVER (PARTITION BY id) AS first_seen, max(ts_ingestion) OVER (PARTITION BY id) AS last_seen,
             count(*) OVER (PARTITION BY id) AS deliveries
      FROM s WHERE id IS NOT NULL)
SELECT id, name, brewery_type, street, city, state, postal_code, country, longitude, latitude, phone, website_url,
       first_seen, last_seen, CAST(deliveries AS BIGINT) AS deliveries FROM r WHERE rn = 1
"""

LATEST_PER_ID_SQL = f"""
WITH s AS ({SILVER_ROWS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {LATEST_ORDER_SQL}) AS rn FROM s WHERE id IS NOT NULL)
SELECT id, name, brewery_type, street, city, state, postal_code, country, longitude, latitude, phone, website_url,
       ts_ingestion FROM r WHERE rn = 1
"""

FIRST_DELIVERY_SQL = f"""
WITH s AS ({SILVER_ROWS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {HISTORY_ORDER_SQL}) AS rn FROM s WHERE id IS NOT NULL)
SELECT id, ts_ingestion AS first_seen, state, name FROM r WHERE rn = 1
"""

TOP_CITIES_BY_STATE_SQL = f"""
WITH d AS ({DEDUPE_LATEST_SQL}),
n AS (SELECT id, lower(trim(regexp_replace(state, '\\s+', ' ', 'g'))) AS state,
             lower(trim(regexp_replace(city, '\\s+', ' ', 'g'))) AS city
      FROM d WHERE id IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL),
g AS (SELECT state, city, CAST(count(DISTINCT id) AS BIGINT) AS listings FROM n WHERE state <> '' AND city <> ''
      GROUP BY state, city),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY state ORDER BY listings DESC, city ASC) AS INTEGER) AS rank FROM g)
SELECT state, rank, city, listings FROM r WHERE rank <= 3
"""

TYPE_TRANSITIONS_SQL = f"""
SELECT date_trunc('month', changed_at)::DATE AS month, old_value AS from_type, new_value AS to_type,
       CAST(count(*) AS BIGINT) AS changes, CAST(count(DISTINCT id) AS BIGINT) AS listings
FROM ({LISTING_CHANGE_LOG_SQL}) WHERE field = 'brewery_type' GROUP BY 1, 2, 3
"""


def relocations(silver: DataFrame) -> DataFrame:
    """Per month and pair of states: how often listings moved from one to the other, and how many listings did.

    A new spelling of a state is no move; blank states are passed over.
    """
    placed = silver.select("id", "ts_ingestion", cleaning.normal_form("state").alias("state")).where((F.col("state") != "") & F.col("id").isNotNull()).distinct()
    followed = with_previous(placed, ["id"], ["ts_ingestion", "state"], ["state"], day_bucket("ts_ingestion"))
    moved = followed.where("prev_state != state")
    month = F.trunc(F.to_date("ts_ingestion"), "month").alias("month")
    return moved.groupBy(month, F.col("prev_state").alias("from_state"), F.col("state").alias("to_state")).agg(
        F.count("*").alias("moves"), F.count_distinct("id").alias("listings"))


LANDED_ROWS_SQL = SILVER_ROWS_SQL.replace("FROM listing_envelopes", "FROM landed_envelopes")

_NORMAL_STATE_SQL = "lower(trim(regexp_replace(state, '\\s+', ' ', 'g')))"

RELOCATIONS_SQL = f"""
WITH s AS (SELECT DISTINCT id, ts_ingestion, {_NORMAL_STATE_SQL} AS state FROM ({LANDED_ROWS_SQL}) WHERE id IS NOT NULL),
m AS (SELECT *, lag(state) OVER (PARTITION BY id ORDER BY ts_ingestion, state) AS before FROM s WHERE state <> '')
SELECT CAST(date_trunc('month', ts_ingestion) AS DATE) AS month, before AS from_state, state AS to_state,
       CAST(count(*) AS BIGINT) AS moves, CAST(count(DISTINCT id) AS BIGINT) AS listings
FROM m WHERE before <> state GROUP BY ALL
"""


def host_conflicts(latest: DataFrame) -> DataFrame:
    """Website hosts that listings in several states share: a ``chain`` if all names begin alike, else a ``conflict``.

    ``latest`` has one row per listing with name, state and website_url.
    """
    word = F.lower(F.regexp_extract("name", r"([\p{L}\p{N}]+)", 1))
    rows = latest.select(cleaning.website_host("website_url").alias("host"), cleaning.normal_form("state").alias("state"), F.coalesce(word, F.lit("")).alias("word"))
    shared = rows.where("host IS NOT NULL AND state != ''").groupBy("host").agg(
        F.count("*").alias("listings"), F.count_distinct("state").alias("states"), F.min("word").alias("first"), F.max("word").alias("last"))
    alike = (F.col("first") == F.col("last")) & (F.col("first") != "")
    return shared.where("states > 1").select("host", "listings", "states", F.when(alike, "chain").otherwise("conflict").alias("verdict"))


HOST_CONFLICTS_SQL = f"""
WITH r AS ({LANDED_ROWS_SQL}),
l AS (SELECT id, arg_max((name, state, website_url), (ts_ingestion, {", ".join(TIE_FIELDS)})) AS v FROM r WHERE id IS NOT NULL GROUP BY id),
h AS (SELECT regexp_replace(lower(trim(v[3])), '^[a-z][a-z0-9+.-]*://', '') AS u, v[1] AS name, v[2] AS state FROM l),
k AS (SELECT regexp_replace(regexp_replace(regexp_replace(regexp_replace(u, '[/?#].*$', ''), '^.*@', ''), ':[0-9]*$', ''), '^www\\.', '') AS host,
             {_NORMAL_STATE_SQL} AS state, lower(regexp_extract(coalesce(name, ''), '[\\p{{L}}\\p{{N}}]+')) AS word FROM h)
SELECT host, CAST(count(*) AS BIGINT) AS listings, CAST(count(DISTINCT state) AS BIGINT) AS states,
       CASE WHEN min(word) = max(word) AND min(word) <> '' THEN 'chain' ELSE 'conflict' END AS verdict
FROM k WHERE host <> '' AND state <> '' GROUP BY host HAVING count(DISTINCT state) > 1
"""
