-- One bar of closes per listing and month.
-- uses: daily_closes
SELECT
    sec_id,
    exchange_id,
    date_trunc('month', price_date)::DATE AS month_start,
    count(*)::INTEGER AS day_count,
    first(close_price ORDER BY price_date) AS first_close,
    last(close_price ORDER BY price_date) AS last_close,
    min(close_price) AS low_close,
    max(close_price) AS high_close,
    avg(close_price) AS mean_close
FROM daily_closes
GROUP BY ALL
