-- The monthly index of each country after fitting station offsets and index in turn ten times.
-- uses: station_months, station_countries
WITH RECURSIVE means AS MATERIALIZED (
    SELECT * FROM station_months JOIN station_countries USING (station_name)
), fits AS (
    SELECT 0 AS iteration, country, month_start, count(*) AS stations, 0::DOUBLE AS temp_index
    FROM means
    GROUP BY country, month_start
    UNION ALL
    SELECT iteration + 1, country, month_start, count(*), avg(mean_temp - station_offset)
    FROM (
        SELECT
            *,
            avg(mean_temp - temp_index) OVER (PARTITION BY country, station_name) AS station_offset
        FROM means JOIN fits USING (country, month_start)
        WHERE iteration < 10
    )
    GROUP BY iteration, country, month_start
)
SELECT * EXCLUDE (iteration) FROM fits WHERE iteration = 10
