-- The stream ends up with the maxima of the batch job.
-- uses: max_temperature_text
SELECT * FROM max_temperature_text
