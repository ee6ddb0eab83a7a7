-- uses: current_days
SELECT station_id, obs_date, temp_min, temp_max, precip_mm, weather_code,
       temp_min < 0 AND temp_max > 0 AS zero_crossing,
       (weather_code IN (48, 56, 57, 66, 67)) IS TRUE AS is_freezing
FROM current_days
WHERE is_freezing OR (zero_crossing AND precip_mm > 0)
