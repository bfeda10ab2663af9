"""Post locations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _ring_sum(ring: Column, i: int) -> Column:
    return F.aggregate(ring, F.lit(0.0).cast("double"), lambda acc, p: acc + F.try_element_at(p, F.lit(i)))


def post_lon_lat(point: Column, has_point: Column, ring: Column, has_box: Column) -> tuple[Column, Column]:
    """The exact point when present; else the place box's first-ring sums over 4; else 0, 0.

    The divisor is 4 whatever the ring's length (a box has four corners).
    """
    lon = (F.when(has_point, F.try_element_at(point, F.lit(1)))
           .when(has_box, _ring_sum(ring, 1) / 4).otherwise(F.lit(0.0)))
    lat = (F.when(has_point, F.try_element_at(point, F.lit(2)))
           .when(has_box, _ring_sum(ring, 2) / 4).otherwise(F.lit(0.0)))
    return lon, lat
