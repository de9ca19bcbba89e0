-- The reading received last for each station and day.
-- uses: good_lines
SELECT station_name, obs_date, temperature, received_at
FROM good_lines
WHERE obs_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_name, obs_date ORDER BY received_at DESC, temperature DESC
) = 1
