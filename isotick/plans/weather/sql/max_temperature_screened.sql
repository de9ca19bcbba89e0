-- The yearly country maxima of day values, without and with the spikes.
-- uses: station_days, temperature_spikes, station_countries
SELECT
    year(obs_date)::INTEGER AS obs_year,
    country,
    max(temperature) FILTER (next_temp IS NULL) AS max_temp,
    max(temperature) AS unscreened_max,
    count(next_temp) AS spike_days
FROM station_days
LEFT JOIN temperature_spikes USING (station_name, obs_date, temperature)
JOIN station_countries USING (station_name)
GROUP BY ALL
