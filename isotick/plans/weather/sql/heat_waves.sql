-- Runs of three or more days above the station's 90th percentile.
-- uses: station_days
WITH thresholds AS (
    SELECT station_name, list_sort(list(temperature))[(9 * count(*) + 9) // 10] AS threshold
    FROM station_days
    GROUP BY station_name
), hot_days AS (
    SELECT *, obs_date - row_number() OVER (PARTITION BY station_name ORDER BY obs_date)::INT AS run
    FROM station_days JOIN thresholds USING (station_name)
    WHERE temperature > threshold
)
SELECT
    station_name,
    min(obs_date) AS first_day,
    max(obs_date) AS last_day,
    count(*)::INTEGER AS day_count,
    max(temperature) AS peak_temp,
    threshold
FROM hot_days
GROUP BY station_name, run, threshold
HAVING count(*) >= 3
