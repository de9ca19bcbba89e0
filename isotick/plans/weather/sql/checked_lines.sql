-- The observation lines other than headers, with the reason if one is bad.
SELECT
    line,
    received_at,
    CASE
        WHEN length(line) < 30 THEN 'short'
        WHEN NOT regexp_full_match(substr(line, 15, 4), '[0-9]{4}') THEN 'bad_year'
        WHEN NOT regexp_full_match(substr(line, 25, 6), ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN 'bad_temperature'
    END AS reason
FROM observation_lines
WHERE NOT starts_with(line, 'STN---')
