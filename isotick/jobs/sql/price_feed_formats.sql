-- The feed once per format, unchanged.
SELECT unnest(['csv', 'json', 'parquet', 'orc']) AS file_format, * EXCLUDE (received_at)
FROM price_feed
