-- The days from a line's date to its arrival, per country and month.
-- uses: good_lines, station_countries
SELECT
    country,
    date_trunc('month', obs_date)::DATE AS month_start,
    count(*) AS line_count,
    count(*) FILTER (delay > 14) AS late_lines,
    list_sort(list(delay))[(50 * count(*) + 99) // 100] AS median_delay,
    list_sort(list(delay))[(99 * count(*) + 99) // 100] AS p99_delay,
    max(delay) AS max_delay
FROM (SELECT *, (received_at::DATE - obs_date)::INTEGER AS delay FROM good_lines)
JOIN station_countries USING (station_name)
WHERE obs_date IS NOT NULL
GROUP BY ALL
