-- Days more than 20 degrees above, or below, the days on both sides.
-- uses: station_days
SELECT this.*, eve.temperature AS previous_temp, morrow.temperature AS next_temp
FROM station_days AS this
JOIN station_days AS eve
    ON eve.station_name = this.station_name AND eve.obs_date = this.obs_date - 1
JOIN station_days AS morrow
    ON morrow.station_name = this.station_name AND morrow.obs_date = this.obs_date + 1
WHERE round(this.temperature - greatest(eve.temperature, morrow.temperature), 1) > 20
    OR round(least(eve.temperature, morrow.temperature) - this.temperature, 1) > 20
