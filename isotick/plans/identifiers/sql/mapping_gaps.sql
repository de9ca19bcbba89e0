-- A gap opens at an end if every mapping that goes on longer starts later.
-- uses: usable_mappings
SELECT
    external_id,
    id_type_id,
    country,
    ended.end_date AS gap_start,
    min(longer.start_date) AS gap_end,
    (gap_end - gap_start)::INTEGER AS gap_days
FROM usable_mappings AS ended
JOIN usable_mappings AS longer USING (external_id, id_type_id, country)
WHERE longer.end_date > ended.end_date
GROUP BY external_id, id_type_id, country, ended.end_date
HAVING gap_days > 0
