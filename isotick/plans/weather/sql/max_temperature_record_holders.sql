-- The three hottest stations of each year and country.
-- uses: valid_readings, station_countries
SELECT
    obs_year,
    country,
    row_number() OVER (
        PARTITION BY obs_year, country ORDER BY temperature DESC, obs_date, station_name
    )::INTEGER AS place_no,
    station_name,
    temperature AS max_temp,
    obs_date
FROM (
    SELECT * FROM valid_readings
    QUALIFY row_number() OVER (
        PARTITION BY station_name, obs_year ORDER BY temperature DESC, obs_date
    ) = 1
)
JOIN station_countries USING (station_name)
QUALIFY place_no <= 3
