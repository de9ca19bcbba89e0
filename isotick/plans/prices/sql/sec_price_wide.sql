-- One quote row per listing and day.
SELECT
    sec_id,
    exchange_id,
    price_date,
    sec_name,
    exchange_code,
    max(price) FILTER (price_type = 'open' AND isfinite(price)) AS open_price,
    max(price) FILTER (price_type = 'close' AND isfinite(price)) AS close_price,
    max(price) FILTER (price_type = 'bid' AND isfinite(price)) AS bid_price,
    max(price) FILTER (price_type = 'offer' AND isfinite(price)) AS offer_price
FROM price_history LEFT JOIN securities USING (sec_id) LEFT JOIN exchanges USING (exchange_id)
GROUP BY ALL
