-- The stream ends up with the rows of the batch load.
-- uses: price_load
SELECT * FROM price_load
