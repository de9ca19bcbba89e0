-- The highest valid reading of each station and day.
-- uses: valid_readings
SELECT station_name, obs_date, max(temperature) AS temperature FROM valid_readings GROUP BY ALL
