-- Runs of five or more equal closes.
-- uses: daily_closes
SELECT
    sec_id,
    exchange_id,
    min(price_date) AS first_date,
    max(price_date) AS last_date,
    count(*)::INTEGER AS close_count,
    close_price
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY sec_id, exchange_id ORDER BY price_date)
        - row_number() OVER (PARTITION BY sec_id, exchange_id, close_price ORDER BY price_date)
            AS run
    FROM daily_closes
)
GROUP BY sec_id, exchange_id, close_price, run
HAVING count(*) >= 5
