-- The quotes of the first pass that are resolved or may be retried.
-- uses: unblocked_quotes
SELECT
    external_id, id_type_id, exchange_id, country, quote_date AS price_date,
    open_price, close_price, bid_price, offer_price, sec_id
FROM unblocked_quotes
