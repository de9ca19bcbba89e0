-- Each security with the lowest and the number of the securities that it reaches by shared ids.
WITH RECURSIVE links AS (
    SELECT DISTINCT a.sec_id AS here, b.sec_id AS there
    FROM sec_id_external AS a JOIN sec_id_external AS b USING (external_id, id_type_id, country)
    WHERE a.sec_id <> b.sec_id
), reach AS (
    SELECT sec_id, sec_id AS reached FROM sec_id_external WHERE sec_id IS NOT NULL
    UNION
    SELECT sec_id, there FROM reach JOIN links ON here = reached
)
SELECT sec_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size
FROM reach
GROUP BY sec_id
