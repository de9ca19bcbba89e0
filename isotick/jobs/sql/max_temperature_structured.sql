-- The highest temperature per year and country in the structured feed.
-- uses: observation_country_enrich
SELECT obs_year, country, max(temperature) AS max_temp FROM observation_country_enrich GROUP BY ALL
