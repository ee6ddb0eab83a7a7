-- The mark of each source and station according to the load log.
SELECT source_code, station_id, max(watermark_before) AS mark FROM load_log GROUP BY ALL HAVING mark IS NOT NULL
