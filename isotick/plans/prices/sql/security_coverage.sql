-- What the security list, the mappings and the prices each know of every security.
SELECT
    sec_id,
    CASE
        WHEN count(listed) = 0 THEN 'unlisted'
        WHEN count(mapped) = 0 THEN 'unmapped'
        WHEN count(price_date) = 0 THEN 'unquoted'
        ELSE 'covered'
    END AS status,
    count(mapped) AS mapping_rows,
    count(price_date) AS price_rows,
    max(price_date) AS last_date
FROM (
    SELECT sec_id, true AS listed FROM securities
    UNION ALL BY NAME
    SELECT sec_id, true AS mapped FROM sec_id_external WHERE sec_id IS NOT NULL
    UNION ALL BY NAME
    SELECT sec_id, price_date FROM price_history
)
GROUP BY sec_id
