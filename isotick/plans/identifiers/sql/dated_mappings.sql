-- The mappings as written, with their dates read as starts and ends.
SELECT
    *,
    CASE WHEN regexp_full_match(start_date, '\d{4}-\d\d-\d\d') AND start_date >= '0001'
        THEN try_cast(start_date AS DATE)
    END AS starts,
    CASE WHEN regexp_full_match(end_date, '\d{4}-\d\d-\d\d') AND end_date >= '0001'
        THEN try_cast(end_date AS DATE)
    END AS ends
FROM sec_id_external
