-- The quotes of unknown ids with each covering update that arrived within 168 hours.
-- uses: quotes
SELECT
    sec_id,
    exchange_id,
    external_id,
    id_type_id,
    quote_date AS price_date,
    close_price,
    waiting.received_at,
    mapping.received_at AS mapped_at
FROM (FROM quotes ANTI JOIN sec_id_external USING (external_id, id_type_id, country)) AS waiting
JOIN sec_id_updates AS mapping USING (external_id, id_type_id, country)
WHERE sec_id IS NOT NULL
    AND regexp_full_match(start_date, '\d{4}-\d\d-\d\d')
    AND regexp_full_match(end_date, '\d{4}-\d\d-\d\d')
    AND try_cast(start_date AS DATE) BETWEEN DATE '0001-01-01' AND quote_date
    AND try_cast(end_date AS DATE) > quote_date
    AND mapped_at BETWEEN waiting.received_at AND waiting.received_at + INTERVAL 168 HOURS
