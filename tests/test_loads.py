"""Scheduled loads: late rows, repeated and stopped runs, repairs and what is published. All deliveries are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from brewline.sources import tables


def _day(n, hour=0):
    return dt.datetime(2026, 1, n, hour)


def _payload(name, state="S"):
    return f'{{"id": "{name}", "brewery_type": "micro", "state": "{state}"}}'


ROWS = [
    (_day(2), _payload("a"), _day(1, 5)),
    (_day(2), _payload("b"), _day(1, 9)),
    (_day(2), "<html>", _day(1, 23)),
    (_day(3), None, _day(2, 1)),
    (_day(3), '{"state": null}', _day(2, 2)),
    (_day(4), _payload("a"), _day(1, 5)),  # late, and equal to a row of the first load
    (_day(4), _payload("late", ""), _day(1, 9)),
    (_day(4), _payload("late", ""), _day(1, 9)),
    (_day(4), _payload("c", ""), _day(3, 4)),
    (_day(5), _payload("later"), _day(3, 1)),
]


def test_old_gold_stays_readable_while_a_new_version_is_written(spark, scratch):
    one = spark.createDataFrame([("micro", "S", 1, 0, 1)], "brewery_type string, state string, brewery_count long, gid long, position int")
    tables.write_gold(one, scratch)
    with pytest.raises(Exception):
        tables.write_gold(one.withColumn("brewery_count", F.raise_error(F.lit("stopped"))), scratch)
    assert tables.try_read_gold(spark, scratch).collect() == one.collect()
    tables.write_gold(one.withColumn("brewery_count", F.lit(5)), scratch)
    assert tables.try_read_gold(spark, scratch).first()["brewery_count"] == 5
