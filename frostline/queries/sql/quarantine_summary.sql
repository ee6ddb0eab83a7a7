-- uses: quarantined_temperatures
SELECT station_id, rule_code, feed, count(*) AS row_count, min(obs_date) AS first_date, max(obs_date) AS last_date
FROM quarantined_temperatures
GROUP BY ALL
