"""Stations and readings as named views of the session, for those who work in SQL."""

from pyspark.sql import DataFrame

from isotick.operators.lookup import Lookup

# Equal to grouping country_observations, but only one row per station and year is joined.
YEARLY_MAXIMA_QUERY = """
    WITH peaks AS (
        SELECT station_name, obs_year, max(temperature) AS peak
        FROM station_observations
        GROUP BY ALL
    )
    SELECT obs_year, country, max(peak) AS max_temp
    FROM peaks JOIN stations USING (station_name)
    GROUP BY ALL
"""


def create_views(stations: DataFrame, readings: DataFrame) -> None:
    """Create the views ``stations``, ``station_observations`` and ``country_observations``."""
    stations.createOrReplaceTempView("stations")
    readings.createOrReplaceTempView("station_observations")
    countries = Lookup(stations.select("station_name", "country"), ["station_name"])
    countries.join(readings).createOrReplaceTempView("country_observations")
