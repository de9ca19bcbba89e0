-- Rows in and out of the load per day of arrival and exchange name.
-- uses: feed_rows, resolved_quotes, loaded_prices
SELECT
    received_at::DATE AS received_date,
    exchange_name,
    count(*) AS feed_rows,
    count(*) FILTER (prices IS NULL) AS rejected_rows,
    count(*) FILTER (last_pass = 2) AS reopened_rows,
    count(*) FILTER (securities > 1) AS ambiguous_rows,
    coalesce(sum(prices), 0)::BIGINT AS output_rows
FROM feed_rows
LEFT JOIN (
    SELECT row_no, max(pass_no) AS last_pass, count(DISTINCT sec_id) AS securities
    FROM resolved_quotes
    GROUP BY row_no
) USING (row_no)
LEFT JOIN (SELECT row_no, count(*) AS prices FROM loaded_prices GROUP BY row_no) USING (row_no)
GROUP BY ALL
