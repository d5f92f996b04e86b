"""Queries whose output is not fixed exactly: checked against exact answers
within their stated bounds, or against the rows they must come from."""

import json

import duckdb
import pytest
from pyspark.sql import functions as F
from brewline.operators.curation import SILVER_ROWS_SQL
from brewline.plans import queries as q


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["listing_envelopes", "listing_messages", "page_responses", "fetch_attempts", "stage_runs"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


def _key(row):
    return tuple((x is None, "" if x is None else x) for x in row)


def _plain(v):
    return v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v


def _rank_ok(values, v, qq):
    n = len(values)
    return v in values and sum(x <= v for x in values) >= (qq - 0.01) * n and sum(x < v for x in values) <= (qq + 0.01) * n


def test_fetch_quantiles_within_rank_error(spark, sf001):
    a = q.fetch_attempts(spark, sf001).dropDuplicates(["attempt_id"])
    per = {}
    for src, ms in a.select("source", "fetch_ms").collect():
        per.setdefault(src, []).append(float(ms))
    for r in q.approx_fetch_ms_quantiles(spark, sf001).collect():
        vals = per[r["source"]]
        assert r["attempts"] == len(vals)
        assert all(_rank_ok(vals, r[c], qq) for c, qq in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)))


def test_stage_duration_quantiles_within_rank_error(spark, sf001):
    t = q.stage_runs(spark, sf001).dropDuplicates().where("status = 'ok' AND ended_at IS NOT NULL")
    d = t.select("stage", ((F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1e6).alias("d")).collect()
    per = {}
    for stage, v in d:
        per.setdefault(stage, []).append(v)
    for r in q.approx_stage_duration_quantiles(spark, sf001).collect():
        vals = per[r["stage"]]
        assert r["tries"] == len(vals) and _rank_ok(vals, r["p50"], 0.5) and _rank_ok(vals, r["p95"], 0.95)


def test_state_and_type_layout_reads_back_with_null_for_empty(spark, sf001, duck):
    exp = sorted(((r[0], r[1] if r[1] != "" else None) for r in duck.execute(f"SELECT id, state FROM ({SILVER_ROWS_SQL})").fetchall()), key=_key)
    got = sorted((tuple(r) for r in q.silver_by_location_category(spark, sf001).select("id", "state").collect()), key=_key)
    assert got == exp


def test_preview_silver_rows_come_from_silver(spark, sf001):
    rows = q.preview_silver(spark, sf001).collect()
    assert len(rows) == 10
    silver = {tuple(r) for r in q.silver(spark, sf001).collect()}
    assert all(tuple(r) in silver for r in rows)


def test_ingest_lag_matches_an_as_of_join(spark, sf001, duck):
    from brewline.operators import topic

    exp = {_plain(r[0]): (r[1], r[2], None if r[3] is None else round(r[3], 6)) for r in duck.execute(topic.INGEST_LAG_EXACT_SQL).fetchall()}
    rows = q.ingest_lag(spark, sf001).collect()
    got = {r["hour_start"]: (r["deliveries"], r["matched"], None if r["lag_max_s"] is None else round(r["lag_max_s"], 6)) for r in rows}
    assert got == exp
    for r in rows:
        if r["matched"]:
            assert 0 <= r["lag_p50_s"] <= r["lag_p95_s"] <= r["lag_max_s"]
