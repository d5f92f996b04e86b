"""The nearest other listing of every listing, on the globe.

Places are points on a unit sphere in space, so the date line and the poles need
no care: the shorter the straight line between two points, the shorter the way
on the ground. Space is cut into cubes, and a place is compared with those in its
own cube and the 26 around it. An answer not longer than a cube's side is final.
Places without one go on to cubes eight times as wide. They lie apart from all
others, so few of them meet in a cube, whatever its number of other places.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewline.session import checkpoint_root

EARTH_KM = 6371.0
#: Side of the first cubes; few venues share so small a spot at different coordinates.
FINEST_KM = 0.1
WIDEN = 8

_AXES = ("x", "y", "z")


def _places(listings: DataFrame) -> DataFrame:
    """One row per pair of coordinates: its point, its first and last id, and all ids behind them."""
    at_pole = F.abs("latitude") == 90
    longitude = F.when(at_pole, 0.0).when(F.col("longitude") == -180, 180.0).otherwise(F.col("longitude"))
    rows = listings.select("id", (longitude + 0.0).alias("longitude"), (F.col("latitude") + 0.0).alias("latitude"))
    placed = rows.groupBy("longitude", "latitude").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    east, north = F.radians("longitude"), F.radians("latitude")
    points = placed.select("*", (F.cos(north) * F.cos(east)).alias("x"), (F.cos(north) * F.sin(east)).alias("y"), F.sin(north).alias("z"))
    return rows.join(points, ["longitude", "latitude"]).select("id", "first", "last", *_AXES)


def _length(sign: int) -> Column:
    """Length of the difference (-1) or the sum (1) of the points of a place and another."""
    return F.sqrt(reduce(Column.__add__, [F.pow(F.col(a) + sign * F.col(f"other_{a}"), 2) for a in _AXES]))


def nearest_listings(listings: DataFrame) -> DataFrame:
    """(id, nearest_id, distance_km) per listing, from rows (id, longitude, latitude) with one row per id.

    Rows with a missing id or coordinate are left out. Listings at the same
    coordinates have distance 0. A single listing has NULL for both.
    """
    checkpoint_root(listings.sparkSession)
    usable = listings.where("id IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL")
    places = _places(usable).checkpoint()
    shared = places.where("first != last")
    answers = [shared.select("id", F.when(F.col("id") == F.col("first"), F.col("last")).otherwise(F.col("first")).alias("nearest_id"), F.lit(0.0).alias("distance_km"))]
    open_places = places.where("first = last").select("id", *_AXES)
    others = places.where("id = first").select(F.col("id").alias("nearest_id"), *[F.col(a).alias(f"other_{a}") for a in _AXES])
    side = FINEST_KM / EARTH_KM
    while side < 2 * WIDEN and not open_places.isEmpty():
        cubes = [F.xxhash64(*[F.floor(F.col(a) / side) + d for a, d in zip(_AXES, step)]) for step in product((-1, 0, 1), repeat=3)]
        index = others.withColumn("cube", F.xxhash64(*[F.floor(F.col(f"other_{a}") / side) for a in _AXES]))
        met = open_places.withColumn("cube", F.explode(F.array(*cubes))).join(index, "cube").where("id != nearest_id")
        best = met.groupBy("id").agg(F.min(F.struct(_length(-1).alias("line"), "nearest_id", _length(1).alias("sum"))).alias("best"))
        searched = open_places.join(best, "id", "left").withColumn("final", F.coalesce(F.col("best.line") <= side, F.lit(False))).checkpoint()
        km = 2 * EARTH_KM * F.atan2("best.line", "best.sum")
        answers.append(searched.where("final").select("id", "best.nearest_id", km.alias("distance_km")))
        open_places = searched.where("NOT final").select("id", *_AXES)
        side *= WIDEN
    answers.append(open_places.select("id", F.lit(None).cast("string").alias("nearest_id"), F.lit(None).cast("double").alias("distance_km")))
    return reduce(DataFrame.unionByName, answers)
