-- The instants at which a country's highest temperature of the year was beaten.
-- uses: good_lines, station_countries
SELECT
    obs_year,
    country,
    received_at,
    max(temperature) AS max_temp,
    max(max(temperature)) OVER (
        PARTITION BY obs_year, country ORDER BY received_at
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS previous_max
FROM good_lines JOIN station_countries USING (station_name)
WHERE temperature <> 9999.9
GROUP BY obs_year, country, received_at
QUALIFY previous_max IS NULL OR previous_max < max_temp
