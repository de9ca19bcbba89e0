-- Each distinct mapping with each problem it has.
-- uses: dated_mappings
SELECT * FROM (
    SELECT
        sec_id,
        external_id,
        id_type_id,
        country,
        start_date,
        end_date,
        unnest([
            CASE WHEN sec_id IS NULL OR external_id IS NULL OR id_type_id IS NULL OR country IS NULL
                THEN 'null_key'
            END,
            CASE WHEN starts IS NULL THEN 'bad_start' END,
            CASE WHEN ends IS NULL THEN 'bad_end' END,
            CASE WHEN starts >= ends THEN 'empty_interval' END,
            CASE WHEN sec_id IS NOT NULL AND sec_id NOT IN (SELECT sec_id FROM securities)
                THEN 'unknown_security'
            END,
            CASE WHEN copies > 1 THEN 'repeated' END
        ]) AS problem,
        copies
    FROM (SELECT *, count(*) AS copies FROM dated_mappings GROUP BY ALL)
)
WHERE problem IS NOT NULL
