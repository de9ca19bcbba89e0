-- The mappings after whose end the security takes up another.
-- uses: dated_mappings
SELECT
    sec_id,
    ended.external_id,
    id_type_id,
    country,
    ended.ends AS end_date,
    min(successor.starts) AS successor_start
FROM dated_mappings AS ended JOIN dated_mappings AS successor USING (sec_id, id_type_id, country)
WHERE successor.starts >= ended.ends AND ended.external_id IS NOT NULL
GROUP BY ALL
