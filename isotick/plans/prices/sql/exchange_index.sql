-- An equal-weighted index per exchange.
-- uses: daily_returns
SELECT
    exchange_id,
    price_date,
    count(*) AS listings,
    avg(log_return) AS mean_return,
    100 * exp(sum(avg(log_return)) OVER (PARTITION BY exchange_id ORDER BY price_date))
        AS index_level
FROM daily_returns
WHERE log_return IS NOT NULL
GROUP BY exchange_id, price_date
