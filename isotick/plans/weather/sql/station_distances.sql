-- The distance in whole metres from every located station to every other, and to itself.
-- uses: station_parse
WITH located AS (
    SELECT station_name, radians(latitude) AS north, radians(longitude) AS east
    FROM station_parse
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY station_name ORDER BY latitude, longitude) = 1
)
SELECT
    here.station_name,
    there.station_name AS neighbour_name,
    round(2 * 6371000 * asin(sqrt(least(
        sin((here.north - there.north) / 2) ** 2
            + cos(here.north) * cos(there.north) * sin((here.east - there.east) / 2) ** 2,
        1
    ))))::BIGINT AS distance_m
FROM located AS here, located AS there
