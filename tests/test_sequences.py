"""Bucketed ordered scans equal plain per-key windows (brute force)."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from brewline.operators.sequences import with_last_seen, with_next, with_previous


def _events(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", None]), i, rnd.randint(0, 50), rnd.choice(["ok", "err"])) for i in range(400)]
    return spark.createDataFrame(rows, "k string, t long, v long, s string")


def test_previous_and_next_match_lag_and_lead(spark):
    df = _events(spark)
    bucket = F.floor(F.col("t") / 37)
    got = with_next(with_previous(df, ["k"], ["t"], ["v"], bucket), ["k"], ["t"], ["v"], bucket)
    w = Window.partitionBy("k").orderBy("t")
    exp = df.select("t", F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("n"))
    assert sorted(got.select("t", "prev_v", "next_v").collect()) == sorted(exp.collect())


def test_last_seen_matches_running_last(spark):
    df = _events(spark)
    val = F.when(F.col("s") == "ok", F.col("t"))
    got = with_last_seen(df, ["k"], ["t"], val, "seg", F.floor(F.col("t") / 23))
    w = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    exp = df.select("t", F.last(val, ignorenulls=True).over(w).alias("seg"))
    assert sorted(got.select("t", "seg").collect()) == sorted(exp.collect())


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    hot_share=st.floats(min_value=0.0, max_value=0.9),
    width=st.integers(min_value=1, max_value=60),
    seed=st.integers(min_value=0, max_value=10_000),
)
def test_bucketed_scans_equal_plain_windows(spark, hot_share, width, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(300):
        key = "hot" if rnd.random() < hot_share else rnd.choice(["a", "b", "c", None])
        rows.append((key, i, rnd.randint(0, 9), rnd.choice(["ok", "err", "empty"])))
    df = spark.createDataFrame(rows, "k string, t long, v long, s string")
    bucket = F.floor(F.col("t") / width)
    got = with_last_seen(
        with_next(with_previous(df, ["k"], ["t"], ["v"], bucket), ["k"], ["t"], ["v"], bucket),
        ["k"], ["t"], F.when(F.col("s") == "ok", F.col("v")), "seg", bucket,
    )
    w = Window.partitionBy("k").orderBy("t")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    exp = df.select(
        "t", F.lag("v").over(w), F.lead("v").over(w), F.last(F.when(F.col("s") == "ok", F.col("v")), ignorenulls=True).over(run)
    )
    assert sorted(got.select("t", "prev_v", "next_v", "seg").collect()) == sorted(exp.collect())
