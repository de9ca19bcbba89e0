-- What the list and the readings know of each station.
-- uses: listed_stations, station_days
WITH mentions AS (
    SELECT station_name, count(listed) AS list_lines, count(observed) AS observation_rows
    FROM (
        SELECT station_name, true AS listed FROM listed_stations
        UNION ALL BY NAME
        SELECT station_name, true AS observed FROM observations WHERE station_name IS NOT NULL
    )
    GROUP BY station_name
), steps AS (
    SELECT *, obs_date - lag(obs_date) OVER (PARTITION BY station_name ORDER BY obs_date) AS step
    FROM station_days
)
SELECT
    station_name,
    list_lines,
    observation_rows,
    count(obs_date) AS valid_days,
    min(obs_date) AS first_day,
    max(obs_date) AS last_day,
    CASE WHEN count(obs_date) > 0 THEN coalesce(max(step) - 1, 0)::INTEGER END AS longest_gap
FROM mentions LEFT JOIN steps USING (station_name)
GROUP BY station_name, list_lines, observation_rows
