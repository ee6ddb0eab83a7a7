-- uses: dense_history, training_norm
SELECT station_id, obs_date, temp_mean AS temp_0, lag(temp_mean, 1) OVER series AS temp_1,
       lag(temp_mean, 2) OVER series AS temp_2, lag(temp_mean, 3) OVER series AS temp_3,
       lag(temp_mean, 4) OVER series AS temp_4, lag(temp_mean, 5) OVER series AS temp_5,
       lag(temp_mean, 6) OVER series AS temp_6, temp_min AS tmin_0, temp_max AS tmax_0,
       avg(temp_mean) OVER (series ROWS 2 PRECEDING) AS mean_3, avg(temp_mean) OVER (series ROWS 6 PRECEDING) AS mean_7,
       avg(temp_mean) OVER (series ROWS 29 PRECEDING) AS mean_30, temp_0 - temp_1 AS diff_1, precip_mm AS precip_0,
       pressure_hpa AS pressure_0, pressure_hpa - lag(pressure_hpa) OVER series AS pressure_diff_1,
       humidity_pct AS humidity_0, cloud_cover_pct AS cloud_0, wind_speed_ms AS wind_0, snow_depth_cm AS snow_0,
       dew_point_c AS dew_0, norm AS norm_0, temp_0 - norm AS anom_0, mean_7 - norm AS anom_7
FROM (SELECT *, dayofyear(obs_date) AS day_of_year, DATE '2019-01-01' AS cutoff FROM dense_history)
LEFT JOIN training_norm USING (station_id, day_of_year, cutoff)
WINDOW series AS (PARTITION BY station_id ORDER BY obs_date)
