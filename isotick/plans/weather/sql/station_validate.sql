-- Each listed key with each problem that its lines have.
-- uses: station_parse
WITH stations AS (
    SELECT
        *,
        CASE WHEN abs(latitude) <= 90 AND abs(longitude) <= 180
            THEN [latitude, longitude]
        END AS spot
    FROM station_parse
)
SELECT * FROM (
    SELECT station_name, unnest(problems) AS problem, list_lines
    FROM (
        SELECT
            station_name,
            [
                CASE WHEN bool_or(trim(country, ' ') = '') THEN 'blank_country' END,
                CASE WHEN count(DISTINCT country) > 1 THEN 'several_countries' END,
                CASE WHEN count(spot) = 0 THEN 'no_position' END,
                CASE WHEN count(DISTINCT spot) > 1 THEN 'several_positions' END,
                CASE WHEN bool_or(first_day > last_day) THEN 'ends_before_start' END,
                CASE WHEN count(*) > 1 THEN 'repeated' END
            ] AS problems,
            count(*) AS list_lines
        FROM stations
        GROUP BY station_name
    )
)
WHERE problem IS NOT NULL
