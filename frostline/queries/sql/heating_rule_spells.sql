-- uses: cold_runs, last_days
SELECT station_id, min(obs_date) AS spell_from, max(obs_date) AS spell_to,
       list(obs_date ORDER BY obs_date)[5] AS met_on,
       count(*)::INT AS cold_days, spell_to = last_date AS is_open
FROM cold_runs JOIN last_days USING (station_id)
WHERE temp_mean < 8
GROUP BY station_id, run, last_date
HAVING cold_days >= 5
