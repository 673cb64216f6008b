"""Nearest neighbours on a sphere without comparing all pairs.

Points are placed in the cells of a cube grid around the sphere.  A point is
compared with the points of the eight cells that are nearest to it; if the nearest
of them is closer than half a cell is wide, no point outside can be as near.  Points
without such a neighbour go on to a grid four times as coarse.  Only isolated
points get that far, and isolated points lie apart, so few of them meet the
same crowded cell.  The coarsest grid compares with every point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.workspace import save_table

EARTH_RADIUS_KM = 6371.0
# Search distances as a share of the radius, half as wide as a cell; the last one spans the sphere.
REACHES = [2.0 / 4**k for k in range(6, -1, -1)]


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Haversine distance in km between two places in degrees."""
    lat = F.sin(F.radians(lat_b - lat_a) / 2)
    lon = F.sin(F.radians(lon_b - lon_a) / 2)
    a = lat * lat + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon * lon
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def _cell(reach: float, shift: float = 0.0) -> list[Column]:
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    return [F.floor(axis / (2 * reach) + shift).cast("int") for axis in axes]


def _on_sphere(names: list[str], reach: float) -> Column:
    """Whether the sphere passes through a cell; other cells are empty."""
    ends = [(F.col(n).cast("double"), F.col(n) + 1.0) for n in names]
    near = sum((F.pow(F.greatest(a, -b, F.lit(0.0)), 2) for a, b in ends), F.lit(0.0))
    far = sum((F.pow(F.greatest(-a, b), 2) for a, b in ends), F.lit(0.0))
    radius = (0.5 / reach) ** 2
    return (near <= radius * 1.000001) & (far >= radius * 0.999999)


def _asking(sites: DataFrame, reach: float, names: list[str]) -> DataFrame:
    """``sites`` with every cell that may hold points within reach."""
    # They lie in this cell or the next one on each axis.
    asking = sites.select("*", *[c.alias(n) for n, c in zip(names, _cell(reach, -0.5))])
    for n in names:
        asking = asking.withColumn(n, F.explode(F.array(F.col(n), F.col(n) + 1)))
    return asking.where(_on_sphere(names, reach))


def nearest_on_sphere(points: DataFrame, key: str, lat: str, lon: str) -> DataFrame:
    """``key``, ``nearest`` (another key) and ``distance_km`` (3 decimals) per point.

    Keys are unique and coordinates valid degrees.  Of several points at the
    same rounded distance the lowest key wins.  A point that is the only one has
    no row.
    """
    spark = points.sparkSession
    # Points at equal coordinates are one site, known by its two lowest keys.
    located = points.select(F.col(key).alias("key"), F.col(lat).alias("lat"), F.col(lon).alias("lon"))
    located = save_table(located, spark, "points")
    lowest = located.groupBy("lat", "lon").agg(F.min("key").alias("first"))
    second = (
        located.join(lowest, ["lat", "lon"]).where(F.col("key") > F.col("first"))
        .groupBy("lat", "lon").agg(F.min("key").alias("second"))
    )
    sites = save_table(lowest.join(second, ["lat", "lon"], "left"), spark, "sites")

    # Each site looks for the best key around it; its own first key needs another one.
    open_sites = sites
    found = []
    for reach in REACHES:
        names = ["cx", "cy", "cz"]
        cells = [c.alias(n) for n, c in zip(names, _cell(reach))]
        asking = _asking(open_sites, reach, names)
        others = sites.select(
            F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"), F.col("first").alias("other"), *cells
        )
        km = F.round(great_circle_km(F.col("lat"), F.col("lon"), F.col("lat_b"), F.col("lon_b")), 3)
        met = asking.join(others, names).where(F.col("first") != F.col("other"))
        best = met.groupBy("lat", "lon", "first", "second").agg(F.min(F.struct(km.alias("km"), "other")).alias("best"))
        best = open_sites.join(best.select("first", "best"), "first", "left").select(*open_sites.columns, "best")
        last = reach == REACHES[-1]
        # Half a metre of rounding on either side must not hide a tie outside the cells.
        sure = F.coalesce(F.col("best.km") + 0.001 < F.lit(reach * EARTH_RADIUS_KM), F.lit(False)) | F.lit(last)
        searched = save_table(best.withColumn("sure", sure), spark, "nearest-sites")
        found.append(searched.where("sure").drop("sure"))
        open_sites = searched.where("not sure").drop("sure", "best")
        if open_sites.isEmpty():
            break
    nearest = found[0]
    for part in found[1:]:
        nearest = nearest.union(part)

    # At its own site a point finds the lowest other key at distance 0.
    own = F.when(F.col("key") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    here = F.when(own.isNotNull(), F.struct(F.lit(0.0).alias("km"), own.alias("other")))
    return (
        located.join(nearest, ["lat", "lon"])
        .withColumn("choice", F.least(here, F.col("best")))
        .where("choice is not null")
        .select(F.col("key").alias(key), F.col("choice.other").alias("nearest"), F.col("choice.km").alias("distance_km"))
    )
