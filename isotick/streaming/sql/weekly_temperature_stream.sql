-- Weekly maxima per country over the lines that arrived within 14 days.
-- uses: good_lines, station_countries
SELECT
    date_trunc('week', obs_date)::DATE AS week_start,
    country,
    count(*) AS readings,
    max(temperature) AS max_temp
FROM good_lines JOIN station_countries USING (station_name)
WHERE temperature <> 9999.9 AND received_at::DATE - obs_date BETWEEN 0 AND 14
GROUP BY ALL
