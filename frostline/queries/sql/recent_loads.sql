SELECT load_id, station_id, row_number() OVER (PARTITION BY station_id ORDER BY load_id DESC)::INT AS recency, run_id,
       source_code, strftime(timezone('UTC', started_at) + INTERVAL 3 HOUR, '%Y-%m-%d %H:%M') AS started_local, status,
       period_from, period_to, requests, retries, error_message
FROM load_log
QUALIFY recency <= 15
