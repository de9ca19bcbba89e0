-- The mean of each station and month with at least 20 days.
-- uses: station_days
SELECT
    station_name,
    date_trunc('month', obs_date)::DATE AS month_start,
    count(*)::INTEGER AS day_count,
    avg(temperature) AS mean_temp
FROM station_days
GROUP BY ALL
HAVING count(*) >= 20
