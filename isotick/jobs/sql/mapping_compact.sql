-- A run opens at each start that no earlier mapping of the same id and security reaches.
-- uses: usable_mappings
WITH openings AS (
    SELECT sec_id, external_id, id_type_id, country, this.start_date AS opening
    FROM usable_mappings AS this
    JOIN usable_mappings AS other USING (sec_id, external_id, id_type_id, country)
    GROUP BY ALL
    HAVING NOT bool_or(other.start_date < this.start_date AND this.start_date <= other.end_date)
)
SELECT
    mapping.sec_id,
    mapping.external_id,
    mapping.id_type_id,
    mapping.country,
    opening AS start_date,
    max(end_date) AS end_date,
    count(*) AS source_rows
FROM usable_mappings AS mapping ASOF JOIN openings
    ON openings.sec_id = mapping.sec_id
    AND openings.external_id = mapping.external_id
    AND openings.id_type_id = mapping.id_type_id
    AND openings.country = mapping.country
    AND opening <= mapping.start_date
GROUP BY ALL
