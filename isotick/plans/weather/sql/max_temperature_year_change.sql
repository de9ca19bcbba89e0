-- Each country's yearly maximum against earlier years.
-- uses: valid_readings, station_countries
WITH maxima AS (
    SELECT country, obs_year, max(temperature) AS max_temp
    FROM valid_readings JOIN station_countries USING (station_name)
    GROUP BY ALL
)
SELECT
    this.*,
    this.max_temp - max(earlier.max_temp) FILTER (earlier.obs_year = this.obs_year - 1)
        AS year_change,
    coalesce(this.max_temp > max(earlier.max_temp), false) AS is_record
FROM maxima AS this
LEFT JOIN maxima AS earlier ON earlier.country = this.country AND earlier.obs_year < this.obs_year
GROUP BY this.country, this.obs_year, this.max_temp
