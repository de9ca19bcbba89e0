-- The close of each security's main market of the day, with the range over all its markets.
-- uses: daily_closes
SELECT
    sec_id,
    price_date,
    exchange_id,
    close_price,
    coalesce(securities.country = exchanges.country, false) AS at_home,
    count(*) OVER same_day AS listings,
    min(close_price) OVER same_day AS low_close,
    max(close_price) OVER same_day AS high_close
FROM (
    SELECT *, count(*) OVER (PARTITION BY sec_id, exchange_id ORDER BY price_date) AS so_far
    FROM daily_closes
)
LEFT JOIN securities USING (sec_id)
LEFT JOIN exchanges USING (exchange_id)
WINDOW same_day AS (PARTITION BY sec_id, price_date)
QUALIFY row_number() OVER (same_day ORDER BY at_home DESC, so_far DESC, exchange_id) = 1
