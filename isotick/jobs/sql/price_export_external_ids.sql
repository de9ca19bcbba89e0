-- The closes under the ids that were valid on their dates.
-- uses: daily_closes, usable_mappings
SELECT DISTINCT daily_closes.sec_id, exchange_id, price_date, id_type_id, external_id, close_price
FROM daily_closes
LEFT JOIN exchanges USING (exchange_id)
LEFT JOIN usable_mappings AS mapping
    ON mapping.sec_id = daily_closes.sec_id
    AND mapping.country = exchanges.country
    AND start_date <= price_date
    AND price_date < end_date
