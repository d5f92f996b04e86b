"""Missed messages against a simulation of landing, on made-up topic records."""

import datetime as dt
import random

from brewline.operators import landing
from brewline.schemas import MESSAGE_SCHEMA

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def test_each_missed_message_is_landed_once(spark, scratch):
    rnd = random.Random(5)
    at = lambda: START + dt.timedelta(hours=rnd.randrange(120))
    texts = [f'{{"id": "{k}"}}' for k in range(12)]
    sent = [(b"k", rnd.choice(texts[:10]).encode(), "t", rnd.randrange(2), n, at(), 0) for n in range(200)]
    sent += [(b"k", None, "t", 0, 900, START, 0), (b"k", b"\xff", "t", 0, 901, START, 0), (b"k", b"", "t", 0, 902, START, 0)]
    landed = [(rnd.choice(texts[2:]), at()) for _ in range(180)] + [(None, START)]

    expected = set()
    for text in [*texts, ""]:
        waiting = sorted((m[5], m[2], m[3], m[4]) for m in sent if m[1] == text.encode())
        for stamp in sorted(s for t, s in landed if t == text):
            if waiting and waiting[0][0] <= stamp:
                waiting.pop(0)
        expected |= {(*m[1:], text) for m in waiting}

    messages = spark.createDataFrame(sent, MESSAGE_SCHEMA).repartition(3)
    bronze = spark.createDataFrame(landed, "json_str string, ts_ingestion timestamp")
    found = [(r.topic, r.partition, r.offset, r.json_str) for r in landing.land_missed(spark, messages, bronze, f"{scratch}/late").collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert landing.land_missed(spark, messages, bronze, f"{scratch}/late").count() == 0
