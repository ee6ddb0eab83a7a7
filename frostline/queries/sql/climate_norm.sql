-- Averages are rounded in whole numbers; the deviation is first cleared of floating-point noise.
-- uses: day_pools
WITH pooled AS (
    SELECT station_id, day_of_year, obs_date, unnest(['mean', 'min', 'max', 'precip']) AS measure,
           (unnest([temp_mean, temp_min, temp_max, precip_mm])::DECIMAL(30, 6) * 1000000)::HUGEINT AS micro
    FROM day_pools
    WHERE year(obs_date) BETWEEN 1991 AND 2020
), averages AS (
    SELECT station_id, day_of_year, measure, count(DISTINCT year(obs_date))::INT AS years,
           (sign(sum(micro)) * ((abs(sum(micro)) // count(micro) + 50000) // 100000) * 0.1)::DECIMAL(18, 6) AS average,
           round((stddev_samp(micro) / 1000000)::DECIMAL(38, 11), 1)::DECIMAL(18, 6) AS deviation
    FROM pooled
    GROUP BY ALL
)
SELECT station_id, day_of_year, max(average) FILTER (measure = 'mean') AS temp_mean_norm,
       max(average) FILTER (measure = 'min') AS temp_min_norm, max(average) FILTER (measure = 'max') AS temp_max_norm,
       max(deviation) FILTER (measure = 'mean') AS temp_mean_std,
       max(average) FILTER (measure = 'precip') AS precip_norm_mm, years
FROM averages
GROUP BY ALL
