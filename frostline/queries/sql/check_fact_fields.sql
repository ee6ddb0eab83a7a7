SELECT station_id, 'fact_temp_present' AS rule_code, obs_date::VARCHAR AS subject, count(*) AS row_count
FROM daily_facts WHERE valid_to IS NULL AND temp_mean IS NULL GROUP BY ALL
UNION ALL
SELECT station_id, 'fact_temp_source_allowed', temp_source, count(*)
FROM daily_facts WHERE temp_source NOT IN ('station', 'grid_adjusted') GROUP BY ALL
