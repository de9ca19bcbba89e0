-- The quotes that find a security in either pass.
-- uses: resolved_quotes
SELECT
    external_id, id_type_id, exchange_id, country, quote_date AS price_date,
    open_price, close_price, bid_price, offer_price, sec_id, pass_no
FROM resolved_quotes
