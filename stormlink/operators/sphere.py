"""Distances on the earth, and finding points near each other without comparing all of them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def finite(*columns: str) -> Column:
    """Whether all these numbers are there and finite."""
    test = F.lit(True)
    for c in columns:
        test = test & F.coalesce(F.abs(c) < float("inf"), F.lit(False))
    return test


def distance_km(lat: Column, lng: Column, other_lat: Column, other_lng: Column) -> Column:
    """Great-circle distance of two positions given in degrees; exactly 0 for equal ones."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    chord = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lng, other_lng)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _cell(size: float) -> list[Column]:
    """The cube of edge ``size`` (km) that holds a position, in a grid through the earth's centre."""
    lat, lng = F.radians("lat"), F.radians("lng")
    return [F.floor(EARTH_KM * c / size).cast("bigint") for c in (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))]


def positions_within(points: DataFrame, others: DataFrame, km: float) -> DataFrame:
    """Pairs of positions at most ``km`` apart: ``(lat, lng, other_lat, other_lng, km)``.

    Both inputs are distinct, finite ``(lat, lng)`` in degrees. Positions fall into cubes whose
    edge is the straight line between two points ``km`` apart. Neighbours then lie in the same cube
    or in one next to it, at the poles and across the date line too.
    """
    size = 2 * EARTH_KM * math.sin(min(km / EARTH_KM, math.pi) / 2) * (1 + 1e-9) + 1e-6
    names = ("x", "y", "z")
    around = lambda c: F.explode(F.sequence(c - 1, c + 1))
    left = points.select("lat", "lng", *(c.alias(n) for c, n in zip(_cell(size), names, strict=True)))
    right = others.select(F.col("lat").alias("other_lat"), F.col("lng").alias("other_lng"), *(c.alias(n) for c, n in zip(_cell(size), names, strict=True)))
    for name in names:
        right = right.withColumn(name, around(F.col(name)))
    apart = distance_km(F.col("lat"), F.col("lng"), F.col("other_lat"), F.col("other_lng"))
    return left.join(right, list(names)).select("lat", "lng", "other_lat", "other_lng", apart.alias("km")).where(F.col("km") <= km)
