-- The quarantine without the rejected row itself.
-- uses: judged_days
SELECT feed, station_id, obs_date, feed || '_temp_range' AS rule_code, temp_mean, temp_min, temp_max
FROM judged_days WHERE out_of_range
UNION ALL
SELECT feed, station_id, obs_date, feed || '_temp_order', temp_mean, temp_min, temp_max
FROM judged_days WHERE out_of_order
