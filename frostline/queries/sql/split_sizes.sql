-- uses: current_days
SELECT station_id, count(*) FILTER (is_target AND year(obs_date) < 2019) AS train_rows,
       count(*) FILTER (is_target AND year(obs_date) BETWEEN 2019 AND 2021) AS validation_rows,
       count(*) FILTER (is_target AND year(obs_date) >= 2022) AS test_rows,
       train_rows >= 30 AND validation_rows >= 30 AND test_rows >= 30 AS enough
FROM (SELECT *, obs_date - min(obs_date) OVER (PARTITION BY station_id) >= 7 AS is_target FROM current_days)
GROUP BY station_id
