-- Each station's last current day and its cold streak.
-- uses: cold_runs
SELECT station_id, max(obs_date) AS last_date, arg_max(cold_streak_days, obs_date) AS actual_streak
FROM cold_runs
GROUP BY ALL
