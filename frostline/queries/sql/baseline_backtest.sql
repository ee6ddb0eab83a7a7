-- uses: current_days, split_sizes, training_norm
WITH targets AS (
    SELECT station_id, obs_date, temp_mean AS actual, dayofyear(obs_date) AS day_of_year,
           if(year(obs_date) < 2022, 'validation', 'test') AS split,
           if(year(obs_date) < 2022, DATE '2019-01-01', DATE '2022-01-01') AS cutoff,
           unnest([1, 2, 3, 4, 5, 6, 7]) AS horizon
    FROM current_days JOIN split_sizes USING (station_id)
    WHERE enough AND year(obs_date) >= 2019
), predictions AS (
    SELECT targets.*, unnest(['persistence', 'climatology']) AS model_code,
           unnest([earlier.temp_mean::DOUBLE, norm]) AS prediction
    FROM targets
    LEFT JOIN training_norm USING (station_id, day_of_year, cutoff)
    LEFT JOIN current_days AS earlier
        ON earlier.station_id = targets.station_id AND earlier.obs_date = targets.obs_date - horizon
)
SELECT station_id, model_code, split, horizon, count(prediction) AS n, avg(abs(prediction - actual)) AS mae,
       sqrt(avg((prediction - actual) ** 2)) AS rmse, avg(prediction - actual) AS bias,
       avg(((prediction < 8) = (actual < 8))::INT) AS threshold_accuracy
FROM predictions
GROUP BY ALL
