-- Each listing's last known close on every trading day of its exchange.
-- uses: daily_closes
WITH listing_days AS (
    SELECT * FROM (SELECT DISTINCT sec_id, exchange_id FROM daily_closes)
    JOIN (SELECT DISTINCT exchange_id, price_date FROM price_history) USING (exchange_id)
)
SELECT listing_days.*, close_price, daily_closes.price_date AS close_date
FROM listing_days ASOF JOIN daily_closes USING (sec_id, exchange_id, price_date)
