SELECT transform_run_id, station_id, recency,
       strftime(timezone('UTC', started_at) + INTERVAL 3 HOUR, '%Y-%m-%d %H:%M') AS started_local,
       runs.status, error_message, count(step) AS steps,
       count(*) FILTER (lines.status = 'success') AS steps_succeeded,
       count(*) FILTER (lines.status = 'failed') AS steps_failed,
       count(*) FILTER (lines.status = 'skipped') AS steps_skipped,
       coalesce(sum(rows_after), 0)::BIGINT AS total_rows, coalesce(sum(duration_ms), 0)::BIGINT AS total_duration_ms
FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY transform_run_id DESC)::INT AS recency
    FROM transform_runs
) AS runs
LEFT JOIN (SELECT DISTINCT * FROM transform_steps) AS lines USING (transform_run_id)
WHERE recency <= 10
GROUP BY ALL
