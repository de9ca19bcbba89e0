-- The key and country of every station line.
SELECT line, substr(line, 1, 12) AS station_name, substr(line, 44, 2) AS country
FROM station_lines
WHERE regexp_matches(line, '^[0-9]')
