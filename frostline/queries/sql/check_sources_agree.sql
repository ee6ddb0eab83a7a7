-- uses: current_days, monthly_source_bias
SELECT station_id, obs_date, temp_mean_station, temp_mean_grid, temp_mean_bias,
       (temp_mean_station - temp_mean_grid - temp_mean_bias)::DECIMAL(18, 6) AS residual
FROM current_days JOIN monthly_source_bias USING (station_id)
WHERE month = month(obs_date) AND temp_source = 'station' AND residual NOT BETWEEN -5 AND 5
