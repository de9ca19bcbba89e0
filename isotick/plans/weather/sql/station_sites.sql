-- The lowest key and the number of the stations that each reaches in hops of at most 1,000 metres.
-- uses: station_distances
WITH RECURSIVE links AS MATERIALIZED (
    SELECT station_name AS here, neighbour_name AS there
    FROM station_distances
    WHERE distance_m <= 1000
), reach AS (
    SELECT here AS station_name, there AS reached FROM links
    UNION
    SELECT station_name, there FROM reach JOIN links ON here = reached
)
SELECT station_name, min(reached) AS site_name, count(*) AS site_size FROM reach GROUP BY ALL
