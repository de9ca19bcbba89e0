-- The numbered lines of the report.
-- uses: good_lines, listed_stations
SELECT
    row_number() OVER (ORDER BY obs_year, country) AS line_no,
    printf('%d,%s,%.1f', obs_year, trim(country, ' '), max(temperature)) AS line
FROM good_lines JOIN listed_stations USING (station_name)
WHERE NOT contains(good_lines.line, 'STN---')
GROUP BY obs_year, country
