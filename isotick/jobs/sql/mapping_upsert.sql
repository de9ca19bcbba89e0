-- The mapping table with the latest update of each key applied.
WITH winners AS (
    SELECT * EXCLUDE (received_at) FROM sec_id_updates
    WHERE COLUMNS(* EXCLUDE (end_date)) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sec_id, external_id, id_type_id, country, start_date
        ORDER BY received_at DESC, end_date DESC NULLS LAST
    ) = 1
)
SELECT *, 'updated' AS outcome
FROM winners SEMI JOIN sec_id_external USING (sec_id, external_id, id_type_id, country, start_date)
UNION ALL
SELECT *, 'inserted'
FROM winners ANTI JOIN sec_id_external USING (sec_id, external_id, id_type_id, country, start_date)
UNION ALL
SELECT *, 'kept'
FROM sec_id_external ANTI JOIN winners USING (sec_id, external_id, id_type_id, country, start_date)
