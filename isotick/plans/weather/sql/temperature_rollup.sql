-- Statistics of day values by country, year and month, with all totals.
-- uses: station_days, station_countries
SELECT
    CASE grouping(country, obs_year, obs_month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'country' ELSE 'total'
    END AS grain,
    country,
    obs_year,
    obs_month,
    count(DISTINCT station_name) AS stations,
    count(*) AS station_days,
    min(temperature) AS min_temp,
    avg(temperature) AS mean_temp,
    max(temperature) AS max_temp
FROM (
    SELECT *, year(obs_date)::INTEGER AS obs_year, month(obs_date)::INTEGER AS obs_month
    FROM station_days JOIN station_countries USING (station_name)
)
GROUP BY ROLLUP (country, obs_year, obs_month)
HAVING count(*) > 0
