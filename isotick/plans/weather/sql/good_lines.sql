-- The good observation lines with their fields.
-- uses: checked_lines
SELECT
    line,
    received_at,
    substr(line, 1, 12) AS station_name,
    try_cast(substr(line, 15, 4) AS INTEGER) AS obs_year,
    try_cast(regexp_extract(substr(line, 19, 2), '[0-9]{2}') AS INTEGER) AS obs_month,
    try_cast(regexp_extract(substr(line, 21, 2), '[0-9]{2}') AS INTEGER) AS obs_day,
    CASE WHEN obs_year > 0 THEN try(make_date(obs_year, obs_month, obs_day)) END AS obs_date,
    try_cast(substr(line, 25, 6) AS DOUBLE) AS temperature
FROM checked_lines
WHERE reason IS NULL
