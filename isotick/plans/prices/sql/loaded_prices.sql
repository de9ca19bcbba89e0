-- The rows of the price load, with where they came from.
-- uses: resolved_quotes, feed_prices
SELECT
    sec_id, exchange_id, quote_date AS price_date, price_type, price, received_at, row_no, is_latest
FROM resolved_quotes JOIN feed_prices USING (row_no)
