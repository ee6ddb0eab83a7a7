-- The newest open version with a mean, per station and date.
SELECT * FROM daily_facts
WHERE valid_to IS NULL AND temp_mean IS NOT NULL
QUALIFY version_id = max(version_id) OVER (PARTITION BY station_id, obs_date)
