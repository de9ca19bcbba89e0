-- The yearly country maxima and their first arrival.
-- uses: good_lines, listed_stations
SELECT obs_year, country, temperature AS max_temp, received_at AS reached_at
FROM good_lines JOIN listed_stations USING (station_name)
QUALIFY row_number() OVER (
    PARTITION BY obs_year, country ORDER BY temperature DESC, received_at
) = 1
