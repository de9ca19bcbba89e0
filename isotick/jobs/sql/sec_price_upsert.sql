-- The standing price table with the loaded prices merged in.
-- uses: loaded_prices
WITH new_prices AS (
    SELECT * FROM loaded_prices
    QUALIFY row_number() OVER (
        PARTITION BY sec_id, exchange_id, price_date, price_type
        ORDER BY received_at DESC, price DESC
    ) = 1
), old_prices AS (
    SELECT sec_id, exchange_id, price_date, price_type, max(price) AS price
    FROM price_history
    GROUP BY ALL
)
SELECT
    sec_id,
    exchange_id,
    price_date,
    price_type,
    coalesce(new_prices.price, old_prices.price) AS price,
    CASE
        WHEN old_prices.price IS NULL THEN 'inserted'
        WHEN new_prices.price IS NULL THEN 'kept'
        ELSE 'updated'
    END AS outcome
FROM new_prices FULL JOIN old_prices USING (sec_id, exchange_id, price_date, price_type)
