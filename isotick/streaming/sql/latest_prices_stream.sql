-- The newest loaded price of each listing and type.
-- uses: loaded_prices
SELECT sec_id, exchange_id, price_type, price_date, price, received_at
FROM loaded_prices
QUALIFY row_number() OVER (
    PARTITION BY sec_id, exchange_id, price_type
    ORDER BY price_date DESC, received_at DESC, price DESC
) = 1
