-- Pairs of ids of different types that meant the same security at the same time.
-- uses: usable_mappings
SELECT DISTINCT
    sec_id,
    country,
    a.id_type_id AS from_type_id,
    a.external_id AS from_id,
    b.id_type_id AS to_type_id,
    b.external_id AS to_id,
    greatest(a.start_date, b.start_date) AS start_date,
    least(a.end_date, b.end_date) AS end_date
FROM usable_mappings AS a JOIN usable_mappings AS b USING (sec_id, country)
WHERE a.id_type_id < b.id_type_id AND a.start_date < b.end_date AND b.start_date < a.end_date
