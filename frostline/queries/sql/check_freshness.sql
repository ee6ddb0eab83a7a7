-- uses: judged_documents
WITH listed AS (
    SELECT DISTINCT station_id FROM station_listings
)
SELECT station_id, 'fresh_actual' AS rule_code, 'facts' AS subject, max(obs_date) FILTER (valid_to IS NULL) AS last_date
FROM listed LEFT JOIN daily_facts USING (station_id)
GROUP BY ALL HAVING (last_date >= DATE '2023-02-08') IS NOT TRUE
UNION ALL BY NAME
SELECT station_id, 'fresh_forecast' AS rule_code, 'provider' AS subject,
       max(period_from) FILTER (source_code = 'forecast' AND is_valid) AS last_date
FROM listed LEFT JOIN judged_documents USING (station_id)
GROUP BY ALL HAVING (last_date >= DATE '2023-02-10') IS NOT TRUE
UNION ALL BY NAME
SELECT station_id, 'fresh_loads' AS rule_code, source_code AS subject,
       max(finished_at) FILTER (status IN ('success', 'skipped')) AS last_success
FROM listed JOIN load_log USING (station_id)
GROUP BY ALL HAVING (last_success >= TIMESTAMPTZ '2023-02-08 12:00:00+00') IS NOT TRUE
