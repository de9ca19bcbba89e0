-- The feed rows, numbered, with their date read as quote_date.
SELECT
    * EXCLUDE (parts),
    try(make_date(
        nullif(try_cast(parts.y AS INTEGER), 0),
        coalesce(try_cast(parts.m AS INTEGER), 1),
        coalesce(try_cast(parts.d AS INTEGER), 1)
    )) AS quote_date
FROM (
    SELECT
        row_number() OVER (ORDER BY price_feed) AS row_no,
        *,
        regexp_extract(
            price_date,
            '(?s)^[[:space:]]*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?[[:space:]]*$',
            ['y', 'm', 'd']
        ) AS parts
    FROM price_feed
)
