-- uses: issued_forecasts
SELECT station_id, model_code, issue_date, target_date, temp_mean, model_run_id
FROM issued_forecasts
WHERE temp_mean < -50 OR temp_mean > 45
