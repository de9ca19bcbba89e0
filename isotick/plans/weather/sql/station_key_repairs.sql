-- The unlisted names whose letters and digits are those of exactly one listed key.
-- uses: listed_stations
SELECT unlisted.station_name, any_value(listed.station_name) AS listed_name, observation_rows
FROM (
    SELECT station_name, count(*) AS observation_rows
    FROM observations ANTI JOIN listed_stations USING (station_name)
    GROUP BY station_name
) AS unlisted
JOIN listed_stations AS listed
    ON regexp_extract_all(listed.station_name, '[\pL\pN]')
        = regexp_extract_all(unlisted.station_name, '[\pL\pN]')
GROUP BY ALL
HAVING count(DISTINCT listed.station_name) = 1
