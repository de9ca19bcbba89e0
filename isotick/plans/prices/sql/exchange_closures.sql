-- The weekdays within an exchange's life without any price, and its next trading day.
WITH trading_days AS (
    SELECT DISTINCT exchange_id, price_date FROM price_history
), calendar AS (
    SELECT
        exchange_id,
        unnest(generate_series(min(price_date), max(price_date), INTERVAL 1 DAY))::DATE AS closed_on
    FROM trading_days
    GROUP BY exchange_id
)
SELECT calendar.*, price_date AS reopened_on
FROM calendar ASOF JOIN trading_days
    ON trading_days.exchange_id = calendar.exchange_id AND closed_on <= price_date
WHERE closed_on < price_date AND isodow(closed_on) <= 5
