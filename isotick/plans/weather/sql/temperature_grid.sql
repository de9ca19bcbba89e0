-- The monthly anomalies within 1,200 km of each cell's centre, weighted by distance.
-- uses: station_parse, temperature_anomalies
WITH located AS (
    SELECT station_name, radians(latitude) AS north, radians(longitude) AS east
    FROM station_parse
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY station_name ORDER BY latitude, longitude) = 1
),
weights AS (
    SELECT
        station_name,
        south::INTEGER AS cell_south,
        west::INTEGER AS cell_west,
        1 - 2 * 6371 * asin(sqrt(least(
            sin((north - radians(south + 2.5)) / 2) ** 2
                + cos(north) * cos(radians(south + 2.5))
                * sin((east - radians(west + 2.5)) / 2) ** 2,
            1
        ))) / 1200 AS weight
    FROM located, range(-90, 90, 5) AS bands (south), range(-180, 180, 5) AS sectors (west)
)
SELECT
    cell_south,
    cell_west,
    month_start,
    count(*) AS stations,
    sum(weight * anomaly) / sum(weight) AS anomaly
FROM temperature_anomalies JOIN weights USING (station_name)
WHERE weight > 0
GROUP BY ALL
