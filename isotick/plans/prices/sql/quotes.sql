-- Each feed row with each exchange of its name.
-- uses: feed_rows
SELECT feed_rows.*, exchange_id, country
FROM feed_rows JOIN exchanges
    ON country = string_split(exchange_name, ':')[1]
    AND exchange_code = string_split(exchange_name, ':')[2]
