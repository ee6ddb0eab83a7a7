-- uses: forecast_ledger, monthly_source_bias
SELECT ledger.station_id, model_code, issue_date, target_date,
       round(temp_mean + coalesce(temp_mean_bias, 0), 1)::DECIMAL(18, 6) AS temp_mean,
       round(temp_min + coalesce(temp_min_bias, 0), 1)::DECIMAL(18, 6) AS temp_min,
       round(temp_max + coalesce(temp_max_bias, 0), 1)::DECIMAL(18, 6) AS temp_max,
       coalesce(temp_mean_bias, 0) AS bias_correction
FROM forecast_ledger AS ledger
LEFT JOIN monthly_source_bias AS bias
    ON bias.station_id = ledger.station_id AND bias.month = month(target_date) AND model_code = 'provider'
