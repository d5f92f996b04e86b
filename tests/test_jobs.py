"""Silver and gold jobs, incremental loads, layouts and replay."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from brewline.plans import queries as q
from brewline.sources import layouts, tables

UTC = dt.timezone.utc

# Envelopes made up for the test: odd states, a NULL state, a repeat, a broken payload.
ENVELOPES = [
    ('{"id": "a", "brewery_type": "micro", "state": "Ohio"}', dt.datetime(2026, 1, 1, 0, 0, 0, 1, tzinfo=UTC)),
    ('{"id": "a", "brewery_type": "micro", "state": "Ohio"}', dt.datetime(2026, 1, 1, 0, 0, 0, 1, tzinfo=UTC)),
    ('{"id": "b", "brewery_type": null, "state": "a/b"}', dt.datetime(2026, 1, 2, tzinfo=UTC)),
    ('{"id": "c", "brewery_type": "nano", "state": "Kärnten"}', dt.datetime(2026, 1, 3, tzinfo=UTC)),
    ('{"id": "d", "brewery_type": "nano", "state": ""}', dt.datetime(2026, 1, 4, tzinfo=UTC)),
    ('{"id": "e", "brewery_type": "nano", "state": " "}', dt.datetime(2026, 1, 5, tzinfo=UTC)),
    ('{"id": "f", "brewery_type": "micro", "state": "ohio"}', dt.datetime(2026, 1, 6, tzinfo=UTC)),
    ('{"id": "g", "state": null}', dt.datetime(2026, 1, 7, tzinfo=UTC)),
    ('{"id": "h", "state": "Oh', dt.datetime(2026, 1, 8, tzinfo=UTC)),
]


def _bronze(spark):
    return spark.createDataFrame(ENVELOPES, "json_str string, ts_ingestion timestamp")


def _key(r):
    return tuple("" if v is None else str(v) for v in r)


def test_replay_replaces_only_chosen_loads(spark, scratch):
    path = f"{scratch}/silver"
    b = _bronze(spark)
    layouts.build_silver_loads(b, path)
    before = {(r["load_id"], r["id"]) for r in layouts.read_silver_loads(spark, path).collect()}
    changed = b.where(~F.col("json_str").contains('"id": "c"'))
    layouts.replay_loads(changed, path, ["2026-01-03", "2026-01-04"])
    layouts.replay_loads(changed, path, ["2026-01-03", "2026-01-04"])
    after = {(r["load_id"], r["id"]) for r in layouts.read_silver_loads(spark, path).collect()}
    assert before - after == {("2026-01-03", "c")}
    assert after <= before


def test_jsonl_round_trip_keeps_microseconds(spark, scratch):
    path = f"{scratch}/bronze"
    layouts.append_jsonl(_bronze(spark), path)
    rows = layouts.read_jsonl_text_stamps(spark, path).collect()
    src = sorted(((r[0], r[1]) for r in _bronze(spark).collect()), key=_key)
    assert sorted(((r["json_str"], r["ts_ingestion"]) for r in rows), key=_key) == src
    assert all(len(r["ts_text"]) == 26 for r in rows)


def test_silver_by_state_and_type_reads_back(spark, scratch):
    path = f"{scratch}/silver"
    rows = q.silver_rows(_bronze(spark), dt.datetime(2026, 2, 1, tzinfo=UTC))
    layouts.write_silver_by_location_category(rows, path)
    back = layouts.read_silver_by_location_category(spark, path)
    assert sorted(r["state"] or "-" for r in back.collect()) == sorted(["Ohio", "Ohio", "a/b", "Kärnten", "-", " ", "ohio"])


def test_scheduled_steps_from_the_command_line(spark, scratch):
    from brewline.plans import cli
    from brewline.sources import layouts

    bronze_dir = f"{scratch}/bronze"
    layouts.append_jsonl(_bronze(spark), bronze_dir)
    root = f"{scratch}/lake"
    assert cli.main(["silver", "--bronze", bronze_dir, "--root", root, "--run-id", "1"], spark) == "ok"
    assert cli.main(["gold", "--root", root, "--run-id", "1"], spark) == "ok"
    assert cli.main(["silver", "--bronze", bronze_dir, "--root", root, "--run-id", "2"], spark) == "skipped"
    gold = tables.try_read_gold(spark, f"{root}/gold")
    assert gold.where("gid = 3").first()["brewery_count"] == 7


def test_reading_one_load_day_prunes_partitions(spark, scratch):
    path = f"{scratch}/bronze"
    layouts.write_bronze_by_load(_bronze(spark), path)
    day = dt.date(2026, 1, 2)
    one = layouts.read_bronze_by_load(spark, path, [day])
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ingest_date" in plan
    assert sorted(r["json_str"] for r in one.collect()) == sorted(j for j, t in ENVELOPES if t.date() == day)


def test_jsonl_bronze_reader_edge_cases(spark, scratch):
    import os

    os.makedirs(f"{scratch}/bronze")
    # made-up bronze lines: fractional and whole-second stamps, a bad stamp,
    # a blank line and a half-written last line
    lines = [
        '{"json_str": "{\\"state\\": \\"A\\"}", "ts_ingestion": "2026-01-01T00:00:00.123456"}',
        '{"json_str": "{\\"state\\": \\"B\\"}", "ts_ingestion": "2026-01-01T00:00:01"}',
        '{"json_str": "{\\"state\\": \\"C\\"}", "ts_ingestion": "yesterday"}',
        "",
        '{"json_str": "{\\"state\\": \\"D',
    ]
    with open(f"{scratch}/bronze/part-0.json", "w") as fh:
        fh.write("\n".join(lines))
    rows = tables.read_bronze(spark, f"{scratch}/bronze", fmt="json").collect()
    assert len(rows) == 4
    stamps = {r["json_str"]: r["ts_ingestion"] for r in rows if r["json_str"]}
    assert stamps['{"state": "A"}'] == dt.datetime(2026, 1, 1, 0, 0, 0, 123456)
    assert stamps['{"state": "B"}'] == dt.datetime(2026, 1, 1, 0, 0, 1)
    assert stamps['{"state": "C"}'] is None
    assert sum(1 for r in rows if r["json_str"] is None and r["ts_ingestion"] is None) == 1
