"""Geometry on a spherical Earth model.

A position is a struct of Earth-centred Cartesian coordinates (x, y, z) in metres. This avoids
special cases at the antimeridian and the poles, and Euclidean distance is a lower bound on
great-circle distance.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def to_cartesian(latitude: Column, longitude: Column) -> Column:
    """Convert degrees to a Cartesian position. At a pole, all longitudes map to the same point."""
    cos_lat = F.when(F.abs(latitude) == 90, 0.0).otherwise(F.cos(F.radians(latitude)))
    return F.struct(
        (EARTH_RADIUS_M * cos_lat * F.cos(F.radians(longitude))).alias("x"),
        (EARTH_RADIUS_M * cos_lat * F.sin(F.radians(longitude))).alias("y"),
        (EARTH_RADIUS_M * F.sin(F.radians(latitude))).alias("z"),
    )


def vector_length(components: list[Column]) -> Column:
    return F.sqrt(sum(component * component for component in components))


def great_circle_distance_m(point_a: Column, point_b: Column) -> Column:
    """Return the great-circle distance in metres, accurate for both nearby and antipodal points."""
    diff_norm = vector_length([point_a[axis] - point_b[axis] for axis in AXES])
    sum_norm = vector_length([point_a[axis] + point_b[axis] for axis in AXES])
    return 2 * EARTH_RADIUS_M * F.atan2(diff_norm, sum_norm)


def distance_m(point_a: Column, point_b: Column) -> Column:
    """Return ``great_circle_distance_m`` rounded to the nearest metre."""
    return F.floor(great_circle_distance_m(point_a, point_b) + 0.5)
