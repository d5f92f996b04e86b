"""Scheduler metrics computed from the run log (one row per stage try).

A try is (run_id, stage, try_number); rows equal in those are copies of one
try, so every report starts from ``tries()``. All reports are map-side
combined aggregates keyed by stage, run or day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewline.operators.fetch_log import cumulative_series
from brewline.operators.sequences import day_bucket, with_least_ahead

TRY_KEY = ["run_id", "stage", "try_number"]


def tries(run_log: DataFrame) -> DataFrame:
    """One row per stage try."""
    return run_log.dropDuplicates(TRY_KEY)


def duration_s(start: str = "started_at", end: str = "ended_at") -> Column:
    """Elapsed seconds between two stamps as a double (NULL while running)."""
    return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / F.lit(1_000_000.0)


def stage_summary(run_log: DataFrame) -> DataFrame:
    """Per stage and status: tries, total and longest duration, rows written."""
    t = tries(run_log).withColumn("d", duration_s())
    return t.groupBy("stage", "status").agg(
        F.count(F.lit(1)).alias("tries"),
        F.sum("d").alias("duration_s_sum"),
        F.max("d").alias("duration_s_max"),
        F.coalesce(F.sum("rows_out"), F.lit(0)).cast("bigint").alias("rows_out_sum"),
    )


STAGE_SUMMARY_SQL = """
WITH t AS (SELECT DISTINCT ON (run_id, stage, try_number) * FROM stage_runs)
SELECT stage, status, CAST(count(*) AS BIGINT) AS tries,
       sum(epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_s_sum,
       max(epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_s_max,
       CAST(coalesce(sum(rows_out), 0) AS BIGINT) AS rows_out_sum
FROM t GROUP BY stage, status
"""


def run_final_status(run_log: DataFrame) -> DataFrame:
    """Per run: the last status of each stage and the run's outcome."""
    t = tries(run_log)

    def last_status(stage: str) -> Column:
        return F.max_by(F.when(F.col("stage") == stage, F.col("status")), F.when(F.col("stage") == stage, F.col("try_number")))

    runs = t.groupBy("run_id").agg(
        last_status("silver").alias("silver_status"),
        last_status("gold").alias("gold_status"),
        F.count(F.lit(1)).alias("tries"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at_max"),
        F.count_if(F.col("status") == "running").alias("running"),
    )
    outcome = (
        F.when(F.col("gold_status") == "ok", F.lit("ok"))
        .when((F.col("silver_status") == "failed") | (F.col("gold_status") == "failed"), F.lit("failed"))
        .otherwise(F.col("silver_status"))
    )
    return runs.select(
        "run_id",
        "silver_status",
        "gold_status",
        "tries",
        outcome.alias("outcome"),
        "started_at",
        F.when(F.col("running") == 0, F.col("ended_at_max")).alias("ended_at"),
    )


RUN_FINAL_STATUS_SQL = """
WITH t AS (SELECT DISTINCT ON (run_id, stage, try_number) * FROM stage_runs),
r AS (
  SELECT run_id,
         arg_max(status, try_number) FILTER (WHERE stage = 'silver') AS silver_status,
         arg_max(status, try_number) FILTER (WHERE stage = 'gold') AS gold_status,
         CAST(count(*) AS BIGINT) AS tries,
         min(started_at) AS started_at,
         CASE WHEN count(*) FILTER (WHERE status = 'running') = 0 THEN max(ended_at) END AS ended_at
  FROM t GROUP BY run_id)
SELECT run_id, silver_status, gold_status, tries,
       CASE WHEN gold_status = 'ok' THEN 'ok'
            WHEN silver_status = 'failed' OR gold_status = 'failed' THEN 'failed'
            ELSE silver_status END AS outcome,
       started_at, ended_at
FROM r
"""


def daily_run_health(run_log: DataFrame) -> DataFrame:
    """Per UTC day and stage: tries by status and the median ok duration."""
    t = tries(run_log).withColumn("d", duration_s())
    ok = F.col("status") == "ok"
    return t.groupBy(F.to_date("started_at").alias("day"), "stage").agg(
        F.count(F.lit(1)).alias("tries"),
        F.count_if(ok).alias("ok"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
        F.count_if(F.col("status") == "running").alias("running"),
        F.median(F.when(ok, F.col("d"))).alias("ok_median_s"),
    )


DAILY_RUN_HEALTH_SQL = """
WITH t AS (SELECT DISTINCT ON (run_id, stage, try_number) * FROM stage_runs)
SELECT CAST(started_at AS DATE) AS day, stage,
       CAST(count(*) AS BIGINT) AS tries,
       CAST(count(*) FILTER (WHERE status = 'ok') AS BIGINT) AS ok,
       CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE status = 'skipped') AS BIGINT) AS skipped,
       CAST(count(*) FILTER (WHERE status = 'running') AS BIGINT) AS running,
       median((epoch_us(ended_at) - epoch_us(started_at)) / 1e6) FILTER (WHERE status = 'ok') AS ok_median_s
FROM t GROUP BY CAST(started_at AS DATE), stage
"""


def first_failures(run_log: DataFrame) -> DataFrame:
    """One row per run that failed: the earliest start among its failed tries."""
    failed = tries(run_log).where(F.col("status") == "failed")
    return failed.groupBy("run_id").agg(F.min("started_at").alias("failed_at"))


def failure_series(
    run_log: DataFrame,
    as_of: dt.datetime,
    step: dt.timedelta = dt.timedelta(hours=1),
    lookback: dt.timedelta = dt.timedelta(hours=24),
) -> DataFrame:
    """Cumulative failed runs, sampled every ``step`` over ``lookback``."""
    f = first_failures(run_log)
    return cumulative_series(f, [], F.lit(1), "failed_at", as_of, step, lookback, "failed_runs")


def stage_duration_quantiles(run_log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 and p95 duration of successful tries per stage."""
    t = tries(run_log).where((F.col("status") == "ok") & F.col("ended_at").isNotNull()).withColumn("d", duration_s())
    q = F.percentile_approx("d", [0.5, 0.95], accuracy)
    out = t.groupBy("stage").agg(F.count(F.lit(1)).alias("tries"), q.alias("q"))
    return out.select("stage", "tries", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


FAILURE_SERIES_SQL = """
WITH t AS (SELECT DISTINCT ON (run_id, stage, try_number) * FROM stage_runs),
f AS (SELECT run_id, min(started_at) AS failed_at FROM t WHERE status = 'failed' GROUP BY run_id),
g AS (SELECT TIMESTAMPTZ '2026-03-30 00:00:00+00' + k * INTERVAL 1 HOUR AS ts FROM range(1, 25) r(k))
SELECT g.ts, CAST((SELECT count(*) FROM f WHERE f.failed_at < g.ts) AS BIGINT) AS failed_runs FROM g
"""

STAGE_FAILURES_SQL = """
WITH t AS (SELECT DISTINCT ON (run_id, stage, try_number) * FROM stage_runs)
SELECT stage, date_trunc('hour', started_at) AS hour_start, CAST(count(*) AS BIGINT) AS failed_tries,
       CAST(count(DISTINCT run_id) AS BIGINT) AS failed_runs
FROM t WHERE status = 'failed' GROUP BY stage, date_trunc('hour', started_at)
"""


def gold_publish_delay(runs: DataFrame) -> DataFrame:
    """Per silver try that wrote rows: when a gold run published them, and how long they waited.

    That is the gold run which ended first among all that began after the
    silver try had ended; runs may overlap. Both kinds of try stand in one
    sequence ordered by time, in which the least end ahead is carried back, so
    no two tries are joined.
    """
    done = runs.distinct().where("status = 'ok' AND ended_at IS NOT NULL")
    silver = done.where("stage = 'silver' AND rows_out > 0").withColumns({"at": F.col("ended_at"), "published": F.lit(None).cast("timestamp")})
    gold = done.where("stage = 'gold'").withColumns({"at": F.col("started_at"), "published": F.col("ended_at")})
    is_gold = F.col("stage") == "gold"
    tries = silver.unionByName(gold).withColumn("is_gold", is_gold)  # of equal times, the silver try stands first
    seen = with_least_ahead(tries, [], ["at", "is_gold"], F.col("published"), "published_at", day_bucket("at")).where(~F.col("is_gold"))
    waited = (F.unix_micros("published_at") - F.unix_micros("ended_at")) / 1e6
    return seen.select("run_id", "try_number", F.col("ended_at").alias("silver_ended_at"), "published_at", waited.alias("delay_s"))


GOLD_PUBLISH_DELAY_SQL = """
WITH r AS (SELECT DISTINCT * FROM stage_runs WHERE status = 'ok' AND ended_at IS NOT NULL),
s AS (SELECT run_id, try_number, ended_at AS silver_ended_at FROM r WHERE stage = 'silver' AND rows_out > 0),
p AS (SELECT s.*, (SELECT min(ended_at) FROM r WHERE stage = 'gold' AND started_at >= s.silver_ended_at) AS published_at FROM s)
SELECT *, (epoch_us(published_at) - epoch_us(silver_ended_at)) / 1e6 AS delay_s FROM p
"""
