-- The quotes whose last close is not their first.
-- uses: feed_rows
SELECT
    external_id,
    id_type_id,
    exchange_name,
    quote_date AS price_date,
    first(close_price ORDER BY received_at, close_price DESC) AS first_close,
    first(close_price ORDER BY received_at DESC, close_price DESC) AS last_close,
    min(received_at) AS first_received,
    max(received_at) AS last_received
FROM feed_rows
WHERE COLUMNS(['exchange_name', 'quote_date', 'external_id', 'id_type_id']) IS NOT NULL
    AND close_price > 0
    AND isfinite(close_price)
GROUP BY ALL
HAVING first_close <> last_close
