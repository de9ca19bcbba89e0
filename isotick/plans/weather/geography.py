"""Nearest-neighbour search and proximity clustering for stations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotick.functions.sphere import to_cartesian
from isotick.operators.spatial import nearest_neighbours, cluster_by_proximity
from isotick.plans.weather.stations import has_valid_coordinates, parse_stations
from isotick.sources.archive import Archive


def get_station_locations(stations: DataFrame) -> DataFrame:
    """Return one Cartesian position per station with valid coordinates.

    If a station has several, use the one with the lowest latitude, then the lowest longitude.
    """
    return (
        stations.filter(has_valid_coordinates())
        .groupBy(F.col("station_name").alias("name"))
        .agg(F.min(F.struct("latitude", "longitude")).alias("at"))
        .select(
            "name",
            to_cartesian(F.col("at.latitude"), F.col("at.longitude")).alias("position"),
        )
    )


def find_neighbours(stations: DataFrame, num_neighbours: int = 3) -> DataFrame:
    """Find the nearest neighbours of each geolocated station, regardless of country or distance."""
    neighbours = nearest_neighbours(get_station_locations(stations), num_neighbours)
    return neighbours.toDF(
        "station_name", "neighbour_no", "neighbour_name", "distance_m"
    )


def find_sites(stations: DataFrame, max_distance_m: int = 1000) -> DataFrame:
    """Return the name and size of each geolocated station's site.

    A site is a connected component of nearby stations, named after its lowest station key.
    """
    sites = cluster_by_proximity(get_station_locations(stations), max_distance_m)
    return sites.toDF("station_name", "site_name", "site_size")


def station_neighbours(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find each station's three nearest neighbours, for cross-checking its readings."""
    return find_neighbours(parse_stations(Archive(spark, archive_dir)["station_lines"]))


def station_sites(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Group stations within a kilometre of each other into sites, e.g. after a renumbering."""
    return find_sites(parse_stations(Archive(spark, archive_dir)["station_lines"]))
