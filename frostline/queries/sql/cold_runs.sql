-- Current days, numbered within their run of cold days.
-- uses: current_days
SELECT *, count(*) FILTER (temp_mean < 8) OVER (PARTITION BY station_id, run ORDER BY obs_date)::INT AS cold_streak_days
FROM (SELECT *, count(*) FILTER (temp_mean >= 8) OVER (PARTITION BY station_id ORDER BY obs_date) AS run
      FROM current_days)
