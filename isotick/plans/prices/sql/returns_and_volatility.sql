-- Return, volatility over 20 returns, and drawdown.
-- uses: daily_returns
SELECT
    *,
    CASE WHEN count(log_return) OVER recent = 20 THEN stddev_samp(log_return) OVER recent END
        AS volatility,
    1 - close_price / max(close_price) OVER so_far AS drawdown
FROM daily_returns
WINDOW
    so_far AS (PARTITION BY sec_id, exchange_id ORDER BY price_date),
    recent AS (PARTITION BY sec_id, exchange_id ORDER BY price_date ROWS 19 PRECEDING)
