-- The three nearest other stations of each located station.
-- uses: station_distances
SELECT
    station_name,
    row_number() OVER (PARTITION BY station_name ORDER BY distance_m, neighbour_name)::INTEGER
        AS neighbour_no,
    neighbour_name,
    distance_m
FROM station_distances
WHERE neighbour_name <> station_name
QUALIFY neighbour_no <= 3
