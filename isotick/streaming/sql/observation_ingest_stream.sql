-- Every distinct dated reading.
-- uses: good_lines
SELECT DISTINCT station_name, obs_date, temperature FROM good_lines WHERE obs_date IS NOT NULL
