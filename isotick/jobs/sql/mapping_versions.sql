-- The first mappings and the updates that changed something, each known until the next change.
WITH standing AS (
    SELECT DISTINCT
        struct_pack(sec_id, external_id, id_type_id, country, start_date) AS key,
        end_date
    FROM sec_id_external
),
updates AS (
    SELECT
        struct_pack(sec_id, external_id, id_type_id, country, start_date) AS key,
        max(end_date) AS end_date,
        received_at AS known_from
    FROM sec_id_updates
    WHERE COLUMNS(* EXCLUDE end_date) IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT key, end_date, known_from
    FROM updates
    LEFT JOIN (SELECT key, list(end_date) AS ends FROM standing GROUP BY key) USING (key)
    QUALIFY lag([end_date], 1, ends) OVER (PARTITION BY key ORDER BY known_from)
        IS DISTINCT FROM [end_date]
)
SELECT
    unnest(key),
    end_date,
    known_from,
    (
        SELECT min(later.known_from)
        FROM changes AS later
        WHERE later.key = versions.key AND coalesce(later.known_from > versions.known_from, true)
    ) AS known_until
FROM (FROM changes UNION ALL BY NAME FROM standing) AS versions
