"""Laws the reports must satisfy, checked on the odd tables (nulls, repeated
rows and repeated keys)."""

import pytest

from brewline.plans import queries as q


@pytest.fixture(scope="module")
def odd(data_root) -> str:
    return str(data_root / "odd")


def test_dedupe_keeps_every_id_once(spark, odd):
    d = q.dedupe_latest(spark, odd)
    ids = d.where("id IS NOT NULL")
    assert ids.count() == ids.select("id").distinct().count()
    assert ids.count() == q.silver(spark, odd).where("id IS NOT NULL").select("id").distinct().count()
    null_rows = q.silver(spark, odd).where("id IS NULL").count()
    total = q.deduped_cube(spark, odd).where("gid = 3").first()["brewery_count"]
    assert total == ids.count() + null_rows


def test_history_versions_partition_deliveries(spark, odd):
    hist = q.listing_history_scd2(spark, odd)
    current = hist.where("is_current").groupBy("id").count()
    assert current.where("count != 1").count() == 0
    assert current.count() == q.silver(spark, odd).where("id IS NOT NULL").select("id").distinct().count()
    open_ended = hist.where("valid_to IS NULL").count()
    assert open_ended == current.count()
