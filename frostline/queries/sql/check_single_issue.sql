SELECT station_id, model_code, (timezone('UTC', created_at) + INTERVAL 3 HOUR)::DATE AS batch_date,
       count(DISTINCT issue_date) AS issues, count(*) AS row_count, count(DISTINCT target_date) AS targets
FROM model_forecasts
GROUP BY ALL
HAVING issues > 1 OR row_count <> targets
