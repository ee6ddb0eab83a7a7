SELECT station_id, obs_date, count(*) AS versions
FROM daily_facts WHERE valid_to IS NULL GROUP BY ALL HAVING versions > 1
