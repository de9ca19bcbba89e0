-- The days on which the two feeds agree, differ or stand alone.
-- uses: good_lines, station_days
WITH text_days AS (
    SELECT station_name, obs_date, max(temperature) AS from_text
    FROM good_lines
    WHERE obs_date IS NOT NULL AND temperature <> 9999.9
    GROUP BY ALL
)
SELECT
    station_name,
    year(obs_date)::INTEGER AS obs_year,
    count(*) FILTER (from_text = temperature) AS equal_days,
    count(*) FILTER (from_text <> temperature) AS differing_days,
    count(*) FILTER (temperature IS NULL) AS text_only_days,
    count(*) FILTER (from_text IS NULL) AS table_only_days
FROM text_days FULL JOIN station_days USING (station_name, obs_date)
GROUP BY ALL
