-- The keys with several different prices.
SELECT
    sec_id,
    exchange_id,
    price_date,
    price_type,
    count(*) AS price_rows,
    count(DISTINCT price) AS distinct_prices,
    min(price) AS low_price,
    max(price) AS high_price
FROM price_history
GROUP BY ALL
HAVING distinct_prices > 1
