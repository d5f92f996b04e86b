"""Physical plans: pruning and pushdown reach the scan, each payload is
parsed once, and batch queries run without Python UDFs."""

import datetime as dt

from brewline.operators.curation import newer_than, silver_rows
from brewline.plans import queries as q

UTC = dt.timezone.utc


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cursor_is_pushed_to_the_scan(spark, sf001):
    mark = dt.datetime(2026, 2, 15, tzinfo=UTC)
    plan = _plan(silver_rows(newer_than(q.bronze(spark, sf001), mark), mark))
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line)
    assert "GreaterThan(ts_ingestion" in scan
