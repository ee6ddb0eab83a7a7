-- uses: daily_mart
SELECT station_id, obs_date, row_number() OVER (PARTITION BY station_id ORDER BY obs_date DESC)::INT AS recency,
       temp_mean, temp_norm, temp_anomaly, temp_source, cold_streak_days, heating_condition_met, precip_mm,
       weather_description
FROM daily_mart
QUALIFY recency <= 7
