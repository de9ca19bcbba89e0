-- The long price table.
-- uses: loaded_prices
SELECT sec_id, exchange_id, price_date, price_type, price FROM loaded_prices
