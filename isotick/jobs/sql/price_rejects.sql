-- The feed rows that give no price row, with the reason.
-- uses: feed_rows, quotes, unblocked_quotes, resolved_quotes, loaded_prices
SELECT
    external_id,
    id_type_id,
    exchange_name,
    price_date,
    received_at,
    CASE
        WHEN row_no NOT IN (SELECT row_no FROM quotes) THEN 'no_exchange'
        WHEN quote_date IS NULL THEN 'bad_date'
        WHEN row_no NOT IN (
            SELECT row_no FROM quotes JOIN sec_id_external USING (external_id, id_type_id, country)
        ) THEN 'unknown_id'
        WHEN row_no IN (SELECT row_no FROM resolved_quotes) THEN 'no_price'
        WHEN row_no NOT IN (SELECT row_no FROM unblocked_quotes) THEN 'superseded'
        ELSE 'not_covered'
    END AS reason
FROM feed_rows ANTI JOIN loaded_prices USING (row_no)
