-- uses: bias_corrected_forecasts, forecast_ledger, last_days, climate_norm
WITH newest AS (
    SELECT corrected.*, lead_days, precip_mm, precip_prob_pct, weather_code, dayofyear(target_date) AS day_of_year
    FROM bias_corrected_forecasts AS corrected
    JOIN forecast_ledger USING (station_id, model_code, issue_date, target_date)
    QUALIFY issue_date = max(issue_date) OVER (PARTITION BY station_id, model_code)
), ahead AS (
    SELECT *, count(*) FILTER ((temp_mean < 8) IS NOT TRUE) OVER by_date AS run,
           min(target_date) OVER by_date AS first_target
    FROM newest LEFT JOIN last_days USING (station_id)
    WHERE (target_date <= last_date) IS NOT TRUE
    WINDOW by_date AS (PARTITION BY station_id, model_code ORDER BY target_date)
)
SELECT station_id, model_code, issue_date, target_date, lead_days, temp_mean, temp_min, temp_max, bias_correction,
       temp_mean_norm AS temp_norm, round(temp_mean - temp_mean_norm, 1)::DECIMAL(18, 6) AS temp_anomaly, precip_mm,
       precip_prob_pct, description AS weather_description, temp_mean < 8 AS below_heating_threshold,
       (count(*) FILTER (temp_mean < 8) OVER (PARTITION BY station_id, model_code, run ORDER BY target_date)
        + if(run = 0 AND first_target = last_date + 1, actual_streak, 0))::INT AS cold_streak_days,
       cold_streak_days >= 5 AS heating_condition_met, temp_min < 0 AND temp_max > 0 AS zero_crossing,
       (zero_crossing AND coalesce(precip_mm, 0) > 0) OR (weather_code IN (48, 56, 57, 66, 67)) IS TRUE AS ice_risk
FROM ahead
LEFT JOIN climate_norm USING (station_id, day_of_year)
LEFT JOIN weather_codes ON code = weather_code
