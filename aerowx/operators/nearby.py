"""Distances between airports, and which airports lie near each other."""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance on a sphere."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def near_airports(airports: DataFrame, max_km: float) -> DataFrame:
    """All other airports within ``max_km`` of each one: station_id, other_id,
    distance_km and place (from 1, nearest first, equal distances by code).

    Space is divided into cubes as wide as that distance, so an airport only meets
    those in its own cube and the 26 around it, near the poles and the date line as
    anywhere else. Airports without a position are near none.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    width = 2 * math.sin(min(max_km / EARTH_RADIUS_KM, math.pi) / 2)
    cube = lambda x: F.floor(x / width).cast("int")
    placed = airports.where("latitude is not null and longitude is not null").select(
        F.col("icao_id").alias("id"), "latitude", "longitude",
        cube(F.cos(lat) * F.cos(lon)).alias("x"), cube(F.cos(lat) * F.sin(lon)).alias("y"), cube(F.sin(lat)).alias("z"),
    )
    steps = F.array(*[F.struct(*(F.lit(d).alias(f"d{axis}") for d, axis in zip(step, "xyz", strict=True))) for step in product((-1, 0, 1), repeat=3)])
    around = placed.select(F.col("id").alias("station_id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "x", "y", "z", F.inline(steps))
    around = around.select("station_id", "lat", "lon", *((F.col(a) + F.col(f"d{a}")).alias(a) for a in "xyz"))
    pairs = around.join(placed.withColumnRenamed("id", "other_id"), ["x", "y", "z"]).where("station_id <> other_id")
    pairs = pairs.select("station_id", "other_id", distance_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude")).alias("distance_km"))
    nearest = Window.partitionBy("station_id").orderBy("distance_km", "other_id")
    return pairs.where(F.col("distance_km") <= max_km).withColumn("place", F.row_number().over(nearest))
