-- uses: validate_json_payloads, validate_station_files
WITH responses AS (
    FROM validate_json_payloads WHERE source_code = 'grid'
), judged AS (
    SELECT version_id, station_id, obs_date, response_id, file_id,
           CASE WHEN response_id IS NULL AND file_id IS NULL THEN 'no_lineage'
                WHEN response_id IS NOT NULL AND response_id NOT IN (SELECT response_id FROM responses)
                  OR file_id IS NOT NULL AND file_id NOT IN (SELECT file_id FROM station_files) THEN 'dangling'
                WHEN response_id IN (SELECT response_id FROM responses WHERE NOT is_valid)
                  OR file_id IN (SELECT file_id FROM validate_station_files WHERE NOT is_valid) THEN 'invalid_payload'
           END AS problem
    FROM daily_facts
    WHERE valid_to IS NULL
)
SELECT * FROM judged WHERE problem IS NOT NULL
