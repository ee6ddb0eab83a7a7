-- The response that stands for each issue of the provider.
-- uses: judged_documents
SELECT source_code, response_id, period_from AS issue_date, fetched_at
FROM judged_documents
WHERE source_code = 'forecast' AND is_valid
QUALIFY row_number() OVER (PARTITION BY station_id, period_from ORDER BY fetched_at, response_id) = 1
