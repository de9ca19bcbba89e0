-- The long price table when a retry takes only the mappings that ended last.
-- uses: loaded_prices
SELECT sec_id, exchange_id, price_date, price_type, price FROM loaded_prices WHERE is_latest
