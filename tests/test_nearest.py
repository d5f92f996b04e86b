"""Nearest listings against measuring every two, with made-up places."""

import math
import random

import pytest

from brewline.operators import nearest


def _km(a, b):
    """Great-circle distance by the haversine formula."""
    (x1, y1), (x2, y2) = ((math.radians(v) for v in p) for p in (a, b))
    h = math.sin((y1 - y2) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x1 - x2) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def _check(rows, places):
    assert sorted(r.id for r in rows) == sorted(places)
    for r in rows:
        least = min(_km(places[r.id], p) for i, p in places.items() if i != r.id)
        assert r.distance_km == pytest.approx(least, abs=1e-4) and r.nearest_id != r.id
        assert _km(places[r.id], places[r.nearest_id]) == pytest.approx(least, abs=1e-4)


def test_nearest_across_date_line_poles_and_equal_places(spark):
    rnd = random.Random(1)
    places = {
        "east": (179.999, 10.0), "west": (-179.999, 10.0), "line": (180.0, -40.0), "same line": (-180.0, -40.0), "pole": (12.0, 90.0), "same pole": (-99.0, 90.0),
        "near pole": (100.0, 89.9), "over pole": (-80.0, 89.9), "south": (0.0, -90.0), "lonely": (-30.0, -50.0), "a": (5.0, 5.0), "b": (5.0, 5.0), "c": (5.0, 5.0)}
    places |= {f"town{k}": (20 + rnd.gauss(0, 0.01), 50 + rnd.gauss(0, 0.01)) for k in range(150)}
    rows = [(i, *p) for i, p in places.items()] + [(None, 1.0, 1.0), ("no place", None, 3.0)]
    found = nearest.nearest_listings(spark.createDataFrame(rows, "id string, longitude double, latitude double")).collect()
    _check(found, places)
    assert {r.id: r.distance_km for r in found}["same line"] == {r.id: r.distance_km for r in found}["pole"] == 0


def test_one_two_and_no_listings(spark):
    rows = spark.createDataFrame([("a", 10.0, 0.0), ("b", -170.0, 0.0)], "id string, longitude double, latitude double")
    assert {(r.id, r.nearest_id, round(r.distance_km, 3)) for r in nearest.nearest_listings(rows).collect()} == {("a", "b", 20015.087), ("b", "a", 20015.087)}
    assert [tuple(r) for r in nearest.nearest_listings(rows.limit(1)).collect()] == [("a", None, None)]
    assert nearest.nearest_listings(rows.limit(0)).count() == 0
