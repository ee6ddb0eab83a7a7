-- uses: current_days
SELECT station_id, obs_date, lag(obs_date) OVER series AS prev_date, lag(temp_mean) OVER series AS prev_temp, temp_mean
FROM current_days
WINDOW series AS (PARTITION BY station_id ORDER BY obs_date)
QUALIFY abs(temp_mean - prev_temp) > 15
