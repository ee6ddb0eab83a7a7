-- uses: cold_runs, climate_norm
SELECT station_id, obs_date, year(obs_date)::INT AS year, month(obs_date)::INT AS month, day_of_year,
       CASE WHEN month IN (12, 1, 2) THEN 'winter' WHEN month <= 5 THEN 'spring' WHEN month <= 8 THEN 'summer'
            ELSE 'autumn' END AS season,
       temp_mean, temp_min, temp_max, temp_source, temp_mean_norm AS temp_norm,
       round(temp_mean - temp_mean_norm, 1)::DECIMAL(18, 6) AS temp_anomaly,
       precip_mm, snowfall_cm, snow_depth_cm, wind_speed_ms, wind_gust_ms, pressure_hpa, humidity_pct, cloud_cover_pct,
       weather_code, description AS weather_description, temp_mean < 8 AS below_heating_threshold, cold_streak_days,
       cold_streak_days >= 5 AS heating_condition_met, temp_min < 0 AND temp_max > 0 AS zero_crossing,
       (zero_crossing AND coalesce(precip_mm, 0) > 0) OR (weather_code IN (48, 56, 57, 66, 67)) IS TRUE AS ice_risk
FROM (SELECT *, dayofyear(obs_date)::INT AS day_of_year FROM cold_runs)
LEFT JOIN climate_norm USING (station_id, day_of_year)
LEFT JOIN weather_codes ON code = weather_code
