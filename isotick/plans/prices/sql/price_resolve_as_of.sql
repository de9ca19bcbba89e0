-- The quotes with the security their id meant on the price date, or with none.
-- uses: first_pass
SELECT
    external_id, id_type_id, exchange_id, country, quote_date AS price_date,
    open_price, close_price, bid_price, offer_price, sec_id
FROM first_pass
