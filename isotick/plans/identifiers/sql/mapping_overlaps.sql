-- The periods in which one id means two securities.
-- uses: usable_mappings
SELECT DISTINCT
    external_id,
    id_type_id,
    country,
    a.sec_id AS sec_id_a,
    b.sec_id AS sec_id_b,
    greatest(a.start_date, b.start_date) AS overlap_start,
    least(a.end_date, b.end_date) AS overlap_end
FROM usable_mappings AS a JOIN usable_mappings AS b USING (external_id, id_type_id, country)
WHERE a.sec_id < b.sec_id AND overlap_start < overlap_end
