-- Each close with its log return on the one before.
-- uses: daily_closes
SELECT
    *,
    ln(close_price / lag(close_price) OVER (PARTITION BY sec_id, exchange_id ORDER BY price_date))
        AS log_return
FROM daily_closes
