-- uses: grid_contents
WITH delivered(source_code, station_id, delivery_id, fetched_at, content) AS (
    SELECT 'grid', station_id, response_id, fetched_at, content
    FROM grid_responses JOIN grid_contents USING (response_id)
    UNION ALL
    SELECT 'station', station_id, file_id, fetched_at, file_year || ' ' || content FROM station_files
)
SELECT source_code, station_id, first(delivery_id ORDER BY fetched_at, delivery_id) AS kept_delivery_id,
       count(*) - 1 AS repeats, max(fetched_at) AS last_fetched_at
FROM delivered
GROUP BY source_code, station_id, content
HAVING repeats > 0
