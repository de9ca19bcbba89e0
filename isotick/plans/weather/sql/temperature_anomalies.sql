-- Monthly means against the station's normal for the calendar month.
-- uses: station_months
SELECT *, avg(mean_temp) OVER same_month AS normal_temp, mean_temp - normal_temp AS anomaly
FROM station_months
WINDOW same_month AS (PARTITION BY station_name, month(month_start))
QUALIFY count(*) OVER same_month >= 2
