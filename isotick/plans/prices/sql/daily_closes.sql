-- The highest finite close above 0 of each listing and day.
SELECT sec_id, exchange_id, price_date, max(price) AS close_price
FROM price_history
WHERE price_type = 'close' AND isfinite(price) AND price > 0
GROUP BY ALL
