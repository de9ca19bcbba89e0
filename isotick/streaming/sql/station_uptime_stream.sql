-- Each station's spells without a silence of over 72 hours.
-- uses: good_lines
WITH arrivals AS (
    SELECT
        station_name,
        received_at,
        lag(received_at) OVER (PARTITION BY station_name ORDER BY received_at) AS last_heard
    FROM good_lines
), numbered AS (
    SELECT
        *,
        count(*) FILTER (received_at > last_heard + INTERVAL 72 HOURS)
            OVER (PARTITION BY station_name ORDER BY received_at) AS spell
    FROM arrivals
)
SELECT
    station_name,
    min(received_at) AS first_received,
    max(received_at) AS last_received,
    count(*) AS line_count
FROM numbered
GROUP BY station_name, spell
