-- uses: lag_features, current_days, training_norm
WITH cases AS (
    SELECT *, obs_date + horizon AS target_date, dayofyear(target_date) AS day_of_year, DATE '2019-01-01' AS cutoff
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7]) AS horizon FROM lag_features)
)
SELECT station_id, obs_date, horizon, target_date,
       CASE WHEN year(target_date) < 2019 THEN 'train' WHEN year(target_date) < 2022 THEN 'validation' ELSE 'test' END
           AS split,
       label, cases.* EXCLUDE (station_id, obs_date, horizon, target_date, day_of_year, cutoff), norm AS norm_target,
       sin(2 * pi() * day_of_year / 365.25) AS doy_sin, cos(2 * pi() * day_of_year / 365.25) AS doy_cos
FROM cases
JOIN (SELECT station_id, obs_date AS target_date, temp_mean::DOUBLE AS label FROM current_days)
    USING (station_id, target_date)
LEFT JOIN training_norm USING (station_id, day_of_year, cutoff)
