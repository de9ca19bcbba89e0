-- The daily series with gaps of up to seven days interpolated.
-- uses: station_days
WITH stretches AS (
    SELECT
        *,
        lead(obs_date) OVER in_order - obs_date AS days,
        lead(temperature) OVER in_order - temperature AS rise
    FROM station_days
    WINDOW in_order AS (PARTITION BY station_name ORDER BY obs_date)
)
SELECT *, false AS filled FROM station_days
UNION ALL
SELECT station_name, obs_date + step::INTEGER, temperature + rise * step / days, true
FROM (SELECT *, unnest(range(1, days)) AS step FROM stretches WHERE days <= 8)
