from math import asin, cos, radians, sin, sqrt

from pyspark.sql import functions as F

from tessera.operators.nearest import _asking, _cell, great_circle_km, nearest_on_sphere

# Made-up places: a dense cluster, copies, both sides of the 180th meridian, poles and lone islands.
PLACES = [
    *[(i, 50 + (i * 37 % 101) / 50, 8 + (i * 53 % 97) / 50) for i in range(1, 120)],
    (200, 10.0, 179.9999), (201, 10.0, -179.9999), (202, 10.0, 180.0), (203, 10.0, -180.0),
    (300, 90.0, 0.0), (301, 90.0, 120.0), (302, -90.0, 5.0), (303, -40.0, -20.0),
    (400, 1.0, 1.0), (401, 1.0, 1.0), (402, 1.0, 1.0), (399, 1.000001, 1.0),
]


def km(a, b):
    h = sin(radians(b[1] - a[1]) / 2) ** 2 + cos(radians(a[1])) * cos(radians(b[1])) * sin(radians(b[2] - a[2]) / 2) ** 2
    return round(2 * 6371.0 * asin(sqrt(min(h, 1.0))), 3)


def test_nearest_equals_comparing_all_pairs(spark):
    found = nearest_on_sphere(spark.createDataFrame(PLACES, "id long, lat double, lon double"), "id", "lat", "lon")
    got = {r["id"]: (r["distance_km"], r["nearest"]) for r in found.collect()}
    assert got == {p[0]: min((km(p, o), o[0]) for o in PLACES if o[0] != p[0]) for p in PLACES}


def test_a_lone_point_has_no_neighbour(spark):
    one = spark.createDataFrame([(1, 5.0, 5.0)], "id long, lat double, lon double")
    assert nearest_on_sphere(one, "id", "lat", "lon").isEmpty()
    assert nearest_on_sphere(one.limit(0), "id", "lat", "lon").isEmpty()


def test_few_cells_hold_all_points_within_reach(spark):
    names, reach = ["cx", "cy", "cz"], 2.0 / 4**4
    places = spark.createDataFrame(PLACES, "id long, lat double, lon double")
    asked = _asking(places, reach, names).groupBy("id").agg(F.collect_set(F.struct(*names)).alias("cells"), F.count("*").alias("n"))
    assert asked.agg(F.max("n")).first()[0] <= 8
    b = places.select(F.struct(*[c.alias(n) for n, c in zip(names, _cell(reach))]).alias("cell"), *[F.col(c).alias(f"{c}_b") for c in places.columns])
    near = places.join(asked, "id").crossJoin(b).where(great_circle_km(F.col("lat"), F.col("lon"), F.col("lat_b"), F.col("lon_b")) < reach * 6371)
    assert near.count() > 1000 and near.where(~F.array_contains("cells", F.col("cell"))).isEmpty()
