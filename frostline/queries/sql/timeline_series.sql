-- uses: daily_mart, forecast_mart, last_days
SELECT station_id, obs_date AS series_date, unnest(['actual', 'norm']) AS series,
       unnest([temp_mean, temp_norm]) AS value
FROM daily_mart JOIN last_days USING (station_id)
WHERE obs_date >= last_date - 13
UNION ALL
SELECT station_id, target_date, model_code, temp_mean
FROM forecast_mart JOIN last_days USING (station_id)
WHERE model_code IN ('provider', 'boosted') AND target_date BETWEEN last_date + 1 AND last_date + 7
