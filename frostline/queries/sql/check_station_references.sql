-- uses: station_dim_history
SELECT version_id, station_id, obs_date, station_key
FROM daily_facts ANTI JOIN station_dim_history USING (station_key)
WHERE station_key IS NOT NULL
