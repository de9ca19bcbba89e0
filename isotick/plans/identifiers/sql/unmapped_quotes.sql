-- The feed rows of known exchanges whose full id has no mapping, each once.
-- uses: quotes
SELECT DISTINCT row_no, external_id, id_type_id, country, quote_date, sec_name
FROM quotes ANTI JOIN sec_id_external USING (external_id, id_type_id, country)
WHERE external_id IS NOT NULL AND id_type_id IS NOT NULL
