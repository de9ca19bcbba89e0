-- The quotes resolved at once, and the waiting ones with each expired mapping.
-- uses: unblocked_quotes, dated_mappings
SELECT *, 1 AS pass_no, true AS is_latest FROM unblocked_quotes WHERE sec_id IS NOT NULL
UNION ALL
SELECT waiting.* REPLACE (mapping.sec_id AS sec_id), 2, ends = max(ends) OVER (PARTITION BY row_no)
FROM unblocked_quotes AS waiting
JOIN dated_mappings AS mapping USING (external_id, id_type_id, country)
WHERE waiting.sec_id IS NULL
    AND mapping.sec_id IS NOT NULL
    AND starts <= quote_date
    AND ends <= quote_date
    AND quote_date < DATE '2299-12-31'
