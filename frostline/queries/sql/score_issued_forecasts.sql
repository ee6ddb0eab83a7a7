-- uses: issued_forecasts, current_days
SELECT model_code, lead_days, count(*) AS n, avg(abs(temp_mean - actual)) AS mae,
       sqrt(avg((temp_mean - actual) ** 2)) AS rmse, avg(temp_mean - actual) AS bias,
       avg(((temp_mean < 8) = (actual < 8))::INT) AS threshold_accuracy
FROM issued_forecasts
JOIN (SELECT station_id, obs_date AS target_date, temp_mean AS actual FROM current_days) USING (station_id, target_date)
GROUP BY ALL
