"""Producer metrics computed from the fetch log (one row per fetch attempt).

The producer's counters, gauges and latency summaries, its time series and
its retry / idle / restart behaviour are all aggregates over this log. A
repeated ``attempt_id`` is one attempt stored twice, so every report starts
from ``attempts()``. Sums are exact integers; only per-source summaries are
small enough to meet on one node, and ordered scans go through the bucketed
helpers in ``sequences`` so that a busy source is not one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewline.operators.sequences import hour_bucket, with_last_seen, with_previous

ORDER = ["ts", "attempt_id"]


def attempts(fetch_log: DataFrame) -> DataFrame:
    """One row per attempt: copies sharing an ``attempt_id`` collapse to one."""
    return fetch_log.dropDuplicates(["attempt_id"])


def _status(s: str) -> Column:
    return F.col("status") == F.lit(s)


def ingest_counters(fetch_log: DataFrame) -> DataFrame:
    """Per source: messages queued, non-empty pages and empty responses."""
    a = attempts(fetch_log)
    return a.groupBy("source").agg(
        F.coalesce(F.sum(F.when(_status("ok"), F.col("n_sent"))), F.lit(0)).cast("bigint").alias("messages_sent"),
        F.count_if(_status("ok")).alias("pages_fetched"),
        F.count_if(_status("empty")).alias("empty_responses"),
    )


INGEST_COUNTERS_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM fetch_attempts)
SELECT source,
       CAST(coalesce(sum(CASE WHEN status = 'ok' THEN n_sent END), 0) AS BIGINT) AS messages_sent,
       CAST(count(*) FILTER (WHERE status = 'ok') AS BIGINT) AS pages_fetched,
       CAST(count(*) FILTER (WHERE status = 'empty') AS BIGINT) AS empty_responses
FROM a GROUP BY source
"""


def ingest_progress(fetch_log: DataFrame) -> DataFrame:
    """Per source: the page of the latest non-empty fetch, and its time."""
    ok = attempts(fetch_log).where(_status("ok"))
    return ok.groupBy("source").agg(
        F.max_by("page", F.struct(*ORDER)).alias("last_page"),
        F.max("ts").alias("last_fetch_at"),
    )


INGEST_PROGRESS_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM fetch_attempts)
SELECT source, arg_max(page, (ts, attempt_id)) AS last_page, max(ts) AS last_fetch_at
FROM a WHERE status = 'ok' GROUP BY source
"""


def ingest_latency(fetch_log: DataFrame) -> DataFrame:
    """Per source: count and total of fetch times and of publish times."""
    a = attempts(fetch_log)
    published = _status("ok") & F.col("publish_ms").isNotNull()
    return a.groupBy("source").agg(
        F.count(F.lit(1)).alias("fetch_count"),
        F.coalesce(F.sum("fetch_ms"), F.lit(0)).cast("bigint").alias("fetch_ms_sum"),
        F.count_if(published).alias("publish_count"),
        F.coalesce(F.sum(F.when(published, F.col("publish_ms"))), F.lit(0)).cast("bigint").alias("publish_ms_sum"),
    )


INGEST_LATENCY_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM fetch_attempts)
SELECT source,
       CAST(count(*) AS BIGINT) AS fetch_count,
       CAST(coalesce(sum(fetch_ms), 0) AS BIGINT) AS fetch_ms_sum,
       CAST(count(*) FILTER (WHERE status = 'ok' AND publish_ms IS NOT NULL) AS BIGINT) AS publish_count,
       CAST(coalesce(sum(publish_ms) FILTER (WHERE status = 'ok' AND publish_ms IS NOT NULL), 0) AS BIGINT) AS publish_ms_sum
FROM a GROUP BY source
"""


def _micros(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return (t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def sample_index(ts: Column, as_of: dt.datetime, step: dt.timedelta, lookback: dt.timedelta) -> Column:
    """Index k of the first sample time t_k = as_of - lookback + k*step with ts < t_k.

    Events before the first sample get 1, so the running sum over k starts
    from the whole history; events at or after the last sample get NULL.
    """
    start = _micros(as_of - lookback)
    step_us = step // dt.timedelta(microseconds=1)
    n = lookback // step
    k = F.floor((F.unix_micros(ts) - F.lit(start)) / F.lit(step_us)) + F.lit(1)
    k = F.greatest(k, F.lit(1)).cast("int")
    return F.when(k <= F.lit(n), k)


def sample_times(k: Column, as_of: dt.datetime, step: dt.timedelta, lookback: dt.timedelta) -> Column:
    """Sample time t_k for index column ``k``."""
    start = _micros(as_of - lookback)
    step_us = step // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(start) + k.cast("long") * F.lit(step_us))


def cumulative_series(
    events: DataFrame,
    keys: list[str],
    value: Column,
    ts: str,
    as_of: dt.datetime,
    step: dt.timedelta,
    lookback: dt.timedelta,
    name: str,
) -> DataFrame:
    """Running total of ``value`` over all history, sampled at t_1..t_n per key.

    Events are first summed per (key, sample index) with a map-side combined
    aggregate; the grid of n samples is generated per key with ``sequence``,
    so there is no join against a cross product, and the running sum runs
    over n rows per key.
    """
    n = lookback // step
    idx = sample_index(F.col(ts), as_of, step, lookback)
    sums = events.select(*keys, idx.alias("k"), value.alias("v")).where(F.col("k").isNotNull())
    sums = sums.groupBy(*keys, "k").agg(F.sum("v").alias("v"))
    if keys:
        key_df = events.select(*keys).distinct()
        grid = key_df.select(*keys, F.explode(F.sequence(F.lit(1), F.lit(n))).alias("k"))
    else:
        grid = events.sparkSession.range(1, n + 1).select(F.col("id").cast("int").alias("k"))
    joined = grid.join(sums, on=[*keys, "k"], how="left")
    w = Window.partitionBy(*keys).orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.coalesce(F.sum(F.coalesce(F.col("v"), F.lit(0))).over(w), F.lit(0)).cast("bigint")
    return joined.select(*keys, sample_times(F.col("k"), as_of, step, lookback).alias("ts"), total.alias(name))


def sent_series(
    fetch_log: DataFrame,
    as_of: dt.datetime,
    step: dt.timedelta = dt.timedelta(hours=1),
    lookback: dt.timedelta = dt.timedelta(hours=24),
) -> DataFrame:
    """Cumulative messages sent per source, sampled every ``step`` over ``lookback``."""
    a = attempts(fetch_log)
    value = F.when(_status("ok"), F.col("n_sent")).otherwise(F.lit(0))
    return cumulative_series(a, ["source"], value, "ts", as_of, step, lookback, "messages_sent")


def fetch_error_rate_hourly(fetch_log: DataFrame) -> DataFrame:
    """Per source and UTC hour: attempts, errors, their share and timeouts."""
    a = attempts(fetch_log)
    err = _status("error")
    out = a.groupBy("source", F.date_trunc("hour", "ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(err).alias("errors"),
        F.count_if(err & (F.col("fetch_ms") >= 15000)).alias("timeouts"),
    )
    return out.select(
        "source", "hour_start", "attempts", "errors", (F.col("errors") / F.col("attempts")).alias("error_rate"), "timeouts"
    )


FETCH_ERROR_RATE_HOURLY_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM fetch_attempts)
SELECT source, date_trunc('hour', ts) AS hour_start,
       CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE status = 'error') AS BIGINT) AS errors,
       count(*) FILTER (WHERE status = 'error') / count(*) AS error_rate,
       CAST(count(*) FILTER (WHERE status = 'error' AND fetch_ms >= 15000) AS BIGINT) AS timeouts
FROM a GROUP BY source, date_trunc('hour', ts)
"""


def fetch_retry_report(fetch_log: DataFrame) -> DataFrame:
    """Per page visit with failures: how many errors preceded the outcome.

    A visit is a maximal run of consecutive attempts of a source at one page.
    """
    a = attempts(fetch_log)
    d = with_previous(a, ["source"], ORDER, ["page"], hour_bucket("ts"))
    start = F.col("prev_page").isNull() | (F.col("prev_page") != F.col("page"))
    d = with_last_seen(d, ["source"], ORDER, F.when(start, F.struct(*ORDER)), "visit", hour_bucket("ts"))
    visits = d.groupBy("source", "visit").agg(
        F.min_by("page", F.struct(*ORDER)).alias("page"),
        F.count_if(_status("error")).alias("errors"),
        F.max_by("status", F.struct(*ORDER)).alias("last_status"),
    )
    return visits.where(F.col("errors") > 0).select(
        "source",
        "page",
        F.col("visit.ts").alias("first_ts"),
        "errors",
        F.col("last_status").isin("ok", "empty").alias("resolved"),
    )


FETCH_RETRY_REPORT_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM fetch_attempts),
s AS (
  SELECT *, CASE WHEN lag(page) OVER (PARTITION BY source ORDER BY ts, attempt_id) IS DISTINCT FROM page
                 THEN 1 ELSE 0 END AS is_start
  FROM a),
v AS (SELECT *, sum(is_start) OVER (PARTITION BY source ORDER BY ts, attempt_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit FROM s)
SELECT source, arg_min(page, (ts, attempt_id)) AS page, min(ts) AS first_ts,
       CAST(count(*) FILTER (WHERE status = 'error') AS BIGINT) AS errors,
       arg_max(status, (ts, attempt_id)) IN ('ok', 'empty') AS resolved
FROM v GROUP BY source, visit
HAVING count(*) FILTER (WHERE status = 'error') > 0
"""


def empty_poll_streaks(fetch_log: DataFrame) -> DataFrame:
    """Runs of empty responses per source, split at non-empty pages."""
    a = attempts(fetch_log)
    d = with_last_seen(a, ["source"], ORDER, F.when(_status("ok"), F.struct(*ORDER)), "segment", hour_bucket("ts"))
    empties = d.where(_status("empty"))
    return empties.groupBy("source", "segment").agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count(F.lit(1)).alias("polls"),
        F.min_by("page", F.struct(*ORDER)).alias("page"),
    ).drop("segment")


EMPTY_POLL_STREAKS_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM fetch_attempts),
s AS (SELECT *, sum(CASE WHEN status = 'ok' THEN 1 ELSE 0 END)
                OVER (PARTITION BY source ORDER BY ts, attempt_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg FROM a)
SELECT source, min(ts) AS started_at, max(ts) AS ended_at, CAST(count(*) AS BIGINT) AS polls,
       arg_min(page, (ts, attempt_id)) AS page
FROM s WHERE status = 'empty' GROUP BY source, seg
"""


def producer_restarts(fetch_log: DataFrame) -> DataFrame:
    """Restarts (the page falls back) and how many pages each one re-sent."""
    a = attempts(fetch_log)
    d = with_previous(a, ["source"], ORDER, ["page"], hour_bucket("ts"))
    is_restart = F.col("page") < F.col("prev_page")
    label = F.when(is_restart, F.struct("ts", "attempt_id", F.col("prev_page").alias("from_page"), F.col("page").alias("to_page")))
    d = with_last_seen(d, ["source"], ORDER, label, "restart", hour_bucket("ts"))
    d = d.where(F.col("restart").isNotNull())
    resent = _status("ok") & (F.col("page") <= F.col("restart.from_page"))
    out = d.groupBy("source", "restart").agg(F.count_if(resent).alias("resent_pages"))
    return out.select(
        "source",
        F.col("restart.ts").alias("ts"),
        F.col("restart.from_page").alias("from_page"),
        F.col("restart.to_page").alias("to_page"),
        "resent_pages",
    )


PRODUCER_RESTARTS_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM fetch_attempts),
p AS (SELECT *, lag(page) OVER (PARTITION BY source ORDER BY ts, attempt_id) AS prev_page FROM a),
s AS (SELECT *, sum(CASE WHEN page < prev_page THEN 1 ELSE 0 END)
                OVER (PARTITION BY source ORDER BY ts, attempt_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg FROM p),
r AS (SELECT source, seg, ts, prev_page AS from_page, page AS to_page FROM s WHERE page < prev_page)
SELECT r.source, r.ts, r.from_page, r.to_page,
       CAST(count(*) FILTER (WHERE s.status = 'ok' AND s.page <= r.from_page) AS BIGINT) AS resent_pages
FROM r JOIN s ON s.source = r.source AND s.seg = r.seg
GROUP BY r.source, r.ts, r.from_page, r.to_page
"""


def fetch_ms_quantiles(fetch_log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of fetch time per source.

    ``percentile_approx`` keeps a mergeable sketch per task, so the rank
    error stays below 1/accuracy of the count at any scale.
    """
    a = attempts(fetch_log)
    q = F.percentile_approx("fetch_ms", [0.5, 0.9, 0.99], accuracy)
    out = a.groupBy("source").agg(F.count(F.lit(1)).alias("attempts"), q.alias("q"))
    return out.select(
        "source",
        "attempts",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


SENT_SERIES_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM fetch_attempts),
g AS (SELECT TIMESTAMPTZ '2026-03-30 00:00:00+00' + k * INTERVAL 1 HOUR AS ts FROM range(1, 25) r(k)),
src AS (SELECT DISTINCT source FROM a)
SELECT src.source, g.ts,
       CAST(coalesce((SELECT sum(n_sent) FROM a WHERE a.source = src.source AND a.status = 'ok' AND a.ts < g.ts), 0)
            AS BIGINT) AS messages_sent
FROM src CROSS JOIN g
"""

SENT_WINDOWS_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM fetch_attempts)
SELECT source, time_bucket(INTERVAL 1 MINUTE, ts) AS window_start,
       CAST(coalesce(sum(n_sent) FILTER (WHERE status = 'ok'), 0) AS BIGINT) AS messages_sent,
       CAST(count(*) FILTER (WHERE status = 'ok') AS BIGINT) AS ok,
       CAST(count(*) FILTER (WHERE status = 'empty') AS BIGINT) AS empty,
       CAST(count(*) FILTER (WHERE status = 'error') AS BIGINT) AS error
FROM a GROUP BY source, time_bucket(INTERVAL 1 MINUTE, ts)
"""
