-- Going through views changes nothing about the maxima.
-- uses: max_temperature_text
SELECT * FROM max_temperature_text
