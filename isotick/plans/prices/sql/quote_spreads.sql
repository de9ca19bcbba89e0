-- Bid-offer spreads per exchange and day.
WITH sides AS (
    SELECT
        exchange_id,
        price_date,
        max(price) FILTER (price_type = 'bid') AS bid,
        max(price) FILTER (price_type = 'offer') AS offer,
        (offer - bid) / ((offer + bid) / 2) AS spread
    FROM price_history
    WHERE isfinite(price) AND price > 0
    GROUP BY sec_id, exchange_id, price_date
)
SELECT
    exchange_id,
    price_date,
    count(*) AS quotes,
    count(*) FILTER (bid > offer) AS crossed_quotes,
    avg(spread) FILTER (bid <= offer) AS mean_spread,
    median(spread) FILTER (bid <= offer) AS median_spread
FROM sides
WHERE spread IS NOT NULL
GROUP BY ALL
