-- The good lines in the shape of the structured table.
-- uses: good_lines
SELECT station_name, obs_year, obs_month, obs_day, temperature FROM good_lines
