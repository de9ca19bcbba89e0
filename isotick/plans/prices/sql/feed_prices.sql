-- The prices that each feed row holds.
-- uses: feed_rows
SELECT * FROM (
    SELECT
        row_no,
        unnest(['open', 'close', 'bid', 'offer']) AS price_type,
        unnest([open_price, close_price, bid_price, offer_price]) AS price
    FROM feed_rows
)
WHERE price > -0.1::DOUBLE OR isnan(price)
