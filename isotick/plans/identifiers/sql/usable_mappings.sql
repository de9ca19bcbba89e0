-- The mappings that have no null and cover at least one day.
-- uses: dated_mappings
SELECT sec_id, external_id, id_type_id, country, starts AS start_date, ends AS end_date
FROM dated_mappings
WHERE starts < ends AND COLUMNS(*) IS NOT NULL
