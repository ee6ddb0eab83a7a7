WITH pairs AS (
    SELECT later.version_id, max(earlier.version_id) AS previous_version_id
    FROM daily_facts AS later JOIN daily_facts AS earlier USING (station_id, obs_date)
    WHERE earlier.version_id < later.version_id
    GROUP BY ALL
), described AS (
    SELECT *, to_json(daily_facts) AS cells FROM daily_facts
)
SELECT pairs.*, later.station_id, later.obs_date, later.valid_from AS revised_at,
       [name FOR name IN json_keys(later.cells)[5:24] IF (later.cells ->> name) IS DISTINCT FROM (earlier.cells ->> name)]
           AS changed_columns,
       earlier.temp_mean AS temp_mean_before, later.temp_mean AS temp_mean_after,
       earlier.temp_source AS temp_source_before, later.temp_source AS temp_source_after,
       (earlier.temp_mean < 8) != (later.temp_mean < 8) AS crosses_threshold
FROM pairs
JOIN described AS later USING (version_id)
JOIN described AS earlier ON earlier.version_id = previous_version_id
