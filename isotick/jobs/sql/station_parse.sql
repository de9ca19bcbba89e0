-- The station list as a typed table.
-- uses: listed_stations
SELECT
    station_name,
    country,
    trim(substr(line, 14, 29), ' ') AS place,
    numbers[1] AS latitude,
    numbers[2] AS longitude,
    numbers[3] AS height,
    dates[1] AS first_day,
    dates[2] AS last_day
FROM (
    SELECT
        *,
        [
            try_cast(regexp_extract(field, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') AS DOUBLE)
            FOR field IN [substr(line, 47, 7), substr(line, 55, 8), substr(line, 64, 7)]
        ] AS numbers,
        [
            try_strptime(
                CASE WHEN regexp_full_match(field, '[0-9]{8}') AND field >= '0001' THEN field END,
                '%Y%m%d'
            )::DATE
            FOR field IN [substr(line, 72, 8), substr(line, 81, 8)]
        ] AS dates
    FROM listed_stations
)
