-- Each mapping followed step by step to the last one of its security.
-- uses: usable_mappings
WITH RECURSIVE steps AS (
    SELECT this AS mapping, CASE WHEN later.sec_id IS NOT NULL THEN later END AS next_mapping
    FROM usable_mappings AS this
    LEFT JOIN usable_mappings AS later
        ON later.sec_id = this.sec_id
        AND later.id_type_id = this.id_type_id
        AND later.country = this.country
        AND later.start_date >= this.end_date
    QUALIFY row_number() OVER (
        PARTITION BY this ORDER BY later.start_date, later.end_date DESC, later.external_id
    ) = 1
), walks AS (
    SELECT mapping AS origin, mapping AS reached, next_mapping, 0 AS hops FROM steps
    UNION ALL
    SELECT origin, steps.mapping, steps.next_mapping, hops + 1
    FROM walks JOIN steps ON steps.mapping = walks.next_mapping
)
SELECT origin.*, reached.external_id AS final_id, reached.end_date AS final_end, hops
FROM walks
WHERE next_mapping IS NULL
