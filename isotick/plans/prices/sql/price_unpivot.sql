-- The feed with one price per row.
-- uses: feed_rows, feed_prices
SELECT external_id, id_type_id, exchange_name, quote_date AS price_date, price_type, price
FROM feed_rows JOIN feed_prices USING (row_no)
