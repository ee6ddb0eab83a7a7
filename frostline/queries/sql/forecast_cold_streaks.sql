-- uses: issued_forecasts, last_days
WITH newest AS (
    FROM issued_forecasts QUALIFY issue_date = max(issue_date) OVER (PARTITION BY station_id, model_code)
), ahead AS (
    SELECT *, count(*) FILTER (temp_mean >= 8) OVER by_date AS run, min(target_date) OVER by_date AS first_target
    FROM newest LEFT JOIN last_days USING (station_id)
    WHERE (target_date <= last_date) IS NOT TRUE
    WINDOW by_date AS (PARTITION BY station_id, model_code ORDER BY target_date)
)
SELECT station_id, model_code, issue_date, target_date, temp_mean,
       (count(*) FILTER (temp_mean < 8) OVER (PARTITION BY station_id, model_code, run ORDER BY target_date)
        + if(run = 0 AND first_target = last_date + 1, actual_streak, 0))::INT AS cold_streak_days,
       cold_streak_days >= 5 AS heating_condition_met
FROM ahead
