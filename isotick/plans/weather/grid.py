"""Interpolate monthly station anomalies onto a global grid, for mapping across borders."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotick.functions.sphere import (
    EARTH_RADIUS_M,
    great_circle_distance_m,
    to_cartesian,
)
from isotick.plans.weather.climate import temperature_anomalies
from isotick.plans.weather.geography import get_station_locations
from isotick.plans.weather.stations import parse_stations
from isotick.sources.archive import Archive

CELL_DEGREES = 5
MAX_RADIUS_M = 1_200_000
CELL_KEY = ["cell_south", "cell_west"]


def compute_cell_weights(points: DataFrame) -> DataFrame:
    """Collect the ``cells`` within ``MAX_RADIUS_M`` of each point, weighted by distance.

    The ``weight`` decays linearly from 1 at the cell centre to 0 at the maximum radius.
    Candidates are the few grid rows around the point's latitude, across all longitudes, so the
    poles and the antimeridian need no special handling.
    """
    radius_in_rows = math.ceil(
        math.degrees(MAX_RADIUS_M / EARTH_RADIUS_M) / CELL_DEGREES - 0.5
    )
    latitude = F.degrees(F.asin(F.col("position.z") / EARTH_RADIUS_M))
    grid_row = F.floor(latitude / CELL_DEGREES).cast("int")
    row_radius = F.lit(radius_in_rows)
    centre = to_cartesian(*(F.col(edge) + CELL_DEGREES / 2 for edge in CELL_KEY))
    return (
        points.withColumn(
            "row", F.explode(F.sequence(grid_row - row_radius, grid_row + row_radius))
        )
        .withColumn("cell_south", F.col("row") * CELL_DEGREES)
        .filter(F.col("cell_south").between(-90, 90 - CELL_DEGREES))
        .withColumn(
            "cell_west", F.explode(F.expr(f"sequence(-180, 179, {CELL_DEGREES})"))
        )
        .withColumn(
            "weight",
            1 - great_circle_distance_m(F.col("position"), centre) / MAX_RADIUS_M,
        )
        .filter(F.col("weight") > 0)
        .groupBy("name")
        .agg(F.collect_list(F.struct(*CELL_KEY, "weight")).alias("cells"))
    )


def interpolate_anomalies_to_grid(
    anomalies: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute the weighted mean ``anomaly`` and the number of ``stations`` per cell and month.

    Each station's cells are joined as one array and exploded directly into a partial aggregation.
    """
    weights = compute_cell_weights(get_station_locations(stations)).withColumnRenamed(
        "name", "station_name"
    )
    weighted_mean = F.sum(F.col("weight") * F.col("anomaly")) / F.sum("weight")
    return (
        anomalies.join(weights, "station_name")
        .select("month_start", "anomaly", F.inline("cells"))
        .groupBy(*CELL_KEY, "month_start")
        .agg(F.count("*").alias("stations"), weighted_mean.alias("anomaly"))
    )


def temperature_grid(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Interpolate monthly anomalies onto a five-degree grid using all stations within 1,200 km."""
    stations = parse_stations(Archive(spark, archive_dir)["station_lines"])
    return interpolate_anomalies_to_grid(
        temperature_anomalies(spark, archive_dir), stations
    )
