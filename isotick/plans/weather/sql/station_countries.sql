-- Each station once per country.
-- uses: listed_stations
SELECT DISTINCT station_name, country FROM listed_stations
