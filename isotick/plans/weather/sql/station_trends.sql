-- The least-squares slope of each station's anomalies.
-- uses: temperature_anomalies
SELECT
    station_name,
    count(*)::INTEGER AS month_count,
    covar_pop(anomaly, years) / var_pop(years) AS slope
FROM (
    SELECT *, year(month_start) + (month(month_start) - 1) / 12 AS years FROM temperature_anomalies
)
GROUP BY station_name
HAVING count(*) >= 24
