-- The first pass without the unresolved quotes of superseded ids.
-- uses: first_pass, superseded_ids
SELECT * FROM first_pass
WHERE sec_id IS NOT NULL OR NOT EXISTS (
    SELECT 1 FROM superseded_ids AS ended
    WHERE ended.external_id = first_pass.external_id
        AND ended.id_type_id = first_pass.id_type_id
        AND ended.country = first_pass.country
        AND ended.end_date <= first_pass.quote_date
)
