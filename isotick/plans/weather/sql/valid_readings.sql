-- The structured readings with a station, a real date and a measured temperature.
SELECT *, try(make_date(obs_year, obs_month, obs_day)) AS obs_date
FROM observations
WHERE station_name IS NOT NULL
    AND obs_year BETWEEN 1 AND 9999
    AND obs_date IS NOT NULL
    AND isfinite(temperature)
    AND temperature <> 9999.9
