-- The dates to which valid deliveries could advance a load mark.
-- uses: last_observed_dates, judged_documents
SELECT source_code, station_id, load_id, last_date
FROM last_observed_dates
WHERE last_date IS NOT NULL AND (source_code, delivery_id) NOT IN (
    SELECT (source_code, later.response_id)
    FROM judged_documents AS later JOIN judged_documents AS earlier USING (source_code, load_id, station_id)
    WHERE NOT earlier.is_valid AND earlier.period_from < later.period_from)
UNION ALL
SELECT source_code, station_id, load_id, period_from FROM judged_documents WHERE source_code = 'forecast' AND is_valid
