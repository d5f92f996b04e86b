"""Named queries of the listing pipeline over a folder of input tables.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds the
pipeline's Parquet tables (``listing_envelopes``, ``listing_messages``,
``page_responses``, ``fetch_attempts``, ``stage_runs``), and returns a
DataFrame. Jobs that must write (silver, gold, layouts, streams) write below
a fresh folder of the session's checkpoint root and return what they wrote,
read back. Parameters that a report needs (a cut-off, a sampling grid) are
keyword arguments with the values a daily report would use.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from brewline.functions.payload import parse_payload
from brewline.operators import fetch_log, imputation, landing, listings, nearest, quality, run_log, topic
from brewline.operators.curation import parsed_silver, silver_rows
from brewline.schemas import (
    CUBE_DIMS,
    ENVELOPE_SCHEMA,
    FETCH_LOG_SCHEMA,
    MESSAGE_SCHEMA,
    PAGE_RESPONSE_SCHEMA,
    PAYLOAD_FIELDS,
    RUN_LOG_SCHEMA,
)
from brewline.session import pin_utc, stream_path, table_path, workspace
from brewline.sources import layouts, tables

log = logging.getLogger("brewline")

UTC = dt.timezone.utc

# Sampling grid of the metric series: samples every hour over the day before.
SERIES_AS_OF = dt.datetime(2026, 3, 31, tzinfo=UTC)
SERIES_STEP = dt.timedelta(hours=1)
SERIES_LOOKBACK = dt.timedelta(hours=24)

# Cut-off between "before" and "after" in reports comparing two points in time.
DEFAULT_CUT = dt.datetime(2026, 2, 15, tzinfo=UTC)


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze envelopes of a data folder, read with the fixed envelope schema."""
    pin_utc(spark)
    return tables.read_bronze(spark, table_path(data_dir, "listing_envelopes"))


def silver(spark: SparkSession, data_dir: str, fields: tuple[str, ...] = PAYLOAD_FIELDS) -> DataFrame:
    """Silver rows (payload ``fields`` and ``ts_ingestion``) computed from bronze.

    Reports ask only for the fields they use, so the parse reads no more.
    """
    return parsed_silver(bronze(spark, data_dir), fields)


# ---------------------------------------------------------------- silver / gold


# ---------------------------------------------------------------- scheduled loads


# ---------------------------------------------------------------- cube reports


def preview_silver(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Any ``n`` silver rows, for a quick look."""
    return silver(spark, data_dir).select(*PAYLOAD_FIELDS, "ts_ingestion").limit(n)


# ---------------------------------------------------------------- producer metrics


def fetch_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The producer's fetch log."""
    pin_utc(spark)
    return spark.read.schema(FETCH_LOG_SCHEMA).parquet(table_path(data_dir, "fetch_attempts"))


def ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: messages sent, non-empty pages, empty responses."""
    return fetch_log.ingest_counters(fetch_attempts(spark, data_dir))


def ingest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: the latest non-empty page and when it was fetched."""
    return fetch_log.ingest_progress(fetch_attempts(spark, data_dir))


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: count and total of fetch and publish durations."""
    return fetch_log.ingest_latency(fetch_attempts(spark, data_dir))


def sent_series(spark: SparkSession, data_dir: str, as_of=SERIES_AS_OF, step=SERIES_STEP, lookback=SERIES_LOOKBACK) -> DataFrame:
    """Cumulative messages sent per source on an hourly grid."""
    return fetch_log.sent_series(fetch_attempts(spark, data_dir), as_of, step, lookback)


def fetch_error_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of failed fetches per source and UTC hour."""
    return fetch_log.fetch_error_rate_hourly(fetch_attempts(spark, data_dir))


def fetch_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page visits with failed attempts and whether they recovered."""
    return fetch_log.fetch_retry_report(fetch_attempts(spark, data_dir))


def empty_poll_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive empty responses per source."""
    return fetch_log.empty_poll_streaks(fetch_attempts(spark, data_dir))


def producer_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer restarts and the pages each re-sent."""
    return fetch_log.producer_restarts(fetch_attempts(spark, data_dir))


def approx_fetch_ms_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fetch-time percentiles per source."""
    return fetch_log.fetch_ms_quantiles(fetch_attempts(spark, data_dir))


# ---------------------------------------------------------------- scheduler metrics


def stage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduler's run log."""
    pin_utc(spark)
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(table_path(data_dir, "stage_runs"))


def stage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stage and status: tries, durations and rows written."""
    return run_log.stage_summary(stage_runs(spark, data_dir))


def run_final_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: final stage statuses and the run's outcome."""
    return run_log.run_final_status(stage_runs(spark, data_dir))


def daily_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and stage: tries by status and median ok duration."""
    return run_log.daily_run_health(stage_runs(spark, data_dir))


def failure_series(spark: SparkSession, data_dir: str, as_of=SERIES_AS_OF, step=SERIES_STEP, lookback=SERIES_LOOKBACK) -> DataFrame:
    """Cumulative failed runs on an hourly grid."""
    return run_log.failure_series(stage_runs(spark, data_dir), as_of, step, lookback)


def approx_stage_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate duration percentiles of successful tries per stage."""
    return run_log.stage_duration_quantiles(stage_runs(spark, data_dir))


# ---------------------------------------------------------------- data quality


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows that cannot enter silver, written to their own table."""
    path = workspace(spark, "quarantine") + "/quarantine"
    quality.quarantine(bronze(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.schema("json_str string, ts_ingestion timestamp, reason string").parquet(path)


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level payload keys and their JSON types, to catch schema drift."""
    return quality.payload_field_profile(bronze(spark, data_dir))


def invalid_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: silver rows with missing, unparseable or out-of-range coordinates."""
    return quality.coordinate_problems(silver(spark, data_dir, ("state", "longitude", "latitude")))


def null_rate_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payload field: share of NULL or blank silver values."""
    return quality.null_rate_by_field(silver(spark, data_dir))


def state_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw state spellings differing only by case or white space."""
    return quality.state_spelling_variants(silver(spark, data_dir, ("state",)))


def bronze_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bronze rows with their copy counts."""
    return quality.bronze_distinct(bronze(spark, data_dir))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: exact repeats and payloads delivered before."""
    return quality.redelivery_report(bronze(spark, data_dir))


def daily_ingest_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: bronze rows, silver rows and distinct listings."""
    return quality.daily_ingest_volume(bronze(spark, data_dir))


# ---------------------------------------------------------------- listings


def dedupe_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest delivery of each listing id."""
    return listings.dedupe_latest(silver(spark, data_dir))


def deduped_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-by-state cube over latest deliveries."""
    return listings.deduped_cube(silver(spark, data_dir))


def distinct_listing_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-by-state cube of distinct ids and deliveries."""
    return listings.distinct_listing_cube(silver(spark, data_dir, ("id", *CUBE_DIMS)))


def first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id: first and last delivery, counts of deliveries, versions and states."""
    return listings.first_last_seen(silver(spark, data_dir))


def new_listings_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings first seen per day with a running total."""
    return listings.new_listings_daily(silver(spark, data_dir, ("id",)))


def listing_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of each listing's payload versions."""
    return listings.listing_history_scd2(silver(spark, data_dir))


def listing_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field-level changes between consecutive versions of each listing."""
    return listings.listing_change_log(silver(spark, data_dir))


def type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brewery-type changes between versions, per month and type pair."""
    return listings.type_transitions(silver(spark, data_dir))


# ---------------------------------------------------------------- standardized listings


# ---------------------------------------------------------------- topic


def listing_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records of the listing feed, shaped like Kafka source rows."""
    pin_utc(spark)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(data_dir, "listing_messages"))


def landing_gap_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic messages that never reached bronze, landed again."""
    return landing.land_missed(spark, listing_messages(spark, data_dir), bronze(spark, data_dir), f"{workspace(spark, 'landing_gaps')}/landed")


def message_decode_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: messages that cannot be landed as text."""
    return topic.message_decode_failures(listing_messages(spark, data_dir))


def key_value_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose key differs from their payload id."""
    return topic.key_value_mismatch(listing_messages(spark, data_dir))


def topic_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compacted view of the topic: latest record per key."""
    return topic.topic_latest_per_key(listing_messages(spark, data_dir))


def topic_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: offsets, gaps and time span."""
    return topic.topic_offset_ranges(listing_messages(spark, data_dir))


def topic_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages re-sent by the producer shortly after an identical one."""
    return topic.topic_resends(listing_messages(spark, data_dir))


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: bronze deliveries, how many came through the topic, and their lag."""
    return topic.ingest_lag(bronze(spark, data_dir), listing_messages(spark, data_dir))


# ---------------------------------------------------------------- snapshots


def page_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """HTTP transcript of paged directory snapshots."""
    pin_utc(spark)
    return spark.read.schema(PAGE_RESPONSE_SCHEMA).parquet(table_path(data_dir, "page_responses"))


# ---------------------------------------------------------------- layouts


def bronze_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze laid out by ingestion date and hourly load, read back."""
    path = workspace(spark, "bronze_by_load") + "/bronze"
    layouts.write_bronze_by_load(bronze(spark, data_dir), path)
    return layouts.read_bronze_by_load(spark, path)


def silver_by_location_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver laid out by state and brewery type, read back with the silver schema."""
    path = workspace(spark, "silver_by_state_type") + "/silver"
    rows = silver_rows(bronze(spark, data_dir), dt.datetime.now(UTC))
    layouts.write_silver_by_location_category(rows, path)
    return layouts.read_silver_by_location_category(spark, path)


def bronze_to_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze appended as JSON Lines with microsecond stamps, read back."""
    path = workspace(spark, "bronze_jsonl") + "/bronze"
    layouts.append_jsonl(bronze(spark, data_dir), path)
    return layouts.read_jsonl_text_stamps(spark, path)


# ---------------------------------------------------------------- streams


# ---------------------------------------------------------------- matching


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.latest_per_id(silver(spark, data_dir))


def gold_publish_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long the rows of each silver run waited until a gold run published them."""
    return run_log.gold_publish_delay(stage_runs(spark, data_dir))
