-- uses: last_days, forecast_mart, best_model
SELECT station_id, last_date, actual_streak AS cold_streak_days, actual_streak >= 5 AS heating_condition_met,
       min(target_date) FILTER (mart.heating_condition_met AND mart.model_code = 'provider') AS provider_heating_date,
       best.model_code AS best_model,
       min(target_date) FILTER (mart.heating_condition_met AND mart.model_code = best.model_code) AS best_heating_date,
       coalesce(list(target_date ORDER BY target_date) FILTER (ice_risk AND mart.model_code = 'provider'), [])
           AS ice_dates
FROM last_days LEFT JOIN best_model AS best USING (station_id) LEFT JOIN forecast_mart AS mart USING (station_id)
GROUP BY ALL
