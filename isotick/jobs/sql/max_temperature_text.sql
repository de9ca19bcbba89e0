-- The highest temperature per year and country in the fixed-width feed.
-- uses: good_lines, listed_stations
SELECT obs_year, country, max(temperature) AS max_temp
FROM good_lines JOIN listed_stations USING (station_name)
GROUP BY ALL
