-- Each quote with the security of each mapping that covers its date.
-- uses: quotes, dated_mappings
SELECT quotes.*, sec_id
FROM quotes LEFT JOIN dated_mappings AS mapping
    ON mapping.external_id = quotes.external_id
    AND mapping.id_type_id = quotes.id_type_id
    AND mapping.country = quotes.country
    AND starts <= quote_date
    AND quote_date < ends
