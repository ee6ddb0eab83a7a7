-- uses: clean_days
SELECT station_id, obs_date, weather_code, response_id
FROM clean_days
WHERE weather_code IS NOT NULL AND weather_code NOT IN (SELECT code FROM weather_codes)
