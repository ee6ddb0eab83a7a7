-- uses: listed_sources, logged_marks
SELECT station_id, source_code, load_id, status, finished_at, mark AS loaded_until
FROM listed_sources
LEFT JOIN (FROM load_log QUALIFY load_id = max(load_id) OVER (PARTITION BY station_id, source_code))
    USING (station_id, source_code)
LEFT JOIN logged_marks USING (station_id, source_code)
