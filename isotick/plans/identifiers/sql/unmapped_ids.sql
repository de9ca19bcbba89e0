-- The ids missing from the mapping table.
-- uses: unmapped_quotes
SELECT
    external_id,
    id_type_id,
    country,
    count(*) AS feed_rows,
    min(quote_date) AS first_date,
    max(quote_date) AS last_date
FROM unmapped_quotes
GROUP BY ALL
