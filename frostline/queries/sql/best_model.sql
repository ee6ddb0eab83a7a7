-- uses: mae_by_horizon
SELECT station_id, model_code, mean_mae
FROM mae_by_horizon
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY round(mean_mae, 11), model_code) = 1
