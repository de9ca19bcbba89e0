-- The structured observations with the country of every line that lists their station.
-- uses: listed_stations
SELECT observations.*, country FROM observations JOIN listed_stations USING (station_name)
