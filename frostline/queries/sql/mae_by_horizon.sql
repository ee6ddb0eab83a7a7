-- uses: model_quality
SELECT station_id, model_code, max(mae) FILTER (horizon = 1) AS mae_1, max(mae) FILTER (horizon = 2) AS mae_2,
       max(mae) FILTER (horizon = 3) AS mae_3, max(mae) FILTER (horizon = 4) AS mae_4,
       max(mae) FILTER (horizon = 5) AS mae_5, max(mae) FILTER (horizon = 6) AS mae_6,
       max(mae) FILTER (horizon = 7) AS mae_7, avg(mae) AS mean_mae, avg(threshold_accuracy) AS mean_threshold_accuracy
FROM model_quality
WHERE split = 'test'
GROUP BY ALL
