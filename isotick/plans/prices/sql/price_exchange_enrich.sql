-- The feed rows with their exchange and date.
-- uses: quotes
SELECT
    external_id, id_type_id, exchange_id, country, quote_date AS price_date,
    open_price, close_price, bid_price, offer_price
FROM quotes
