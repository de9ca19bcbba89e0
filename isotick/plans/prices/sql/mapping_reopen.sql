-- The mappings, reopened where a waiting quote is dated on or after their end.
-- uses: dated_mappings, unblocked_quotes
SELECT
    * EXCLUDE (starts, ends)
    REPLACE (CASE WHEN reopened THEN '2299-12-31' ELSE end_date END AS end_date)
FROM (
    SELECT
        *,
        sec_id IS NOT NULL AND starts IS NOT NULL AND EXISTS (
            SELECT 1 FROM unblocked_quotes AS waiting
            WHERE waiting.sec_id IS NULL
                AND waiting.external_id = mapping.external_id
                AND waiting.id_type_id = mapping.id_type_id
                AND waiting.country = mapping.country
                AND waiting.quote_date >= mapping.ends
        ) AS reopened
    FROM dated_mappings AS mapping
)
