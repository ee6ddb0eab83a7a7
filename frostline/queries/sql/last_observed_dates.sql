-- uses: judged_documents, json_cells, valid_files, csv_lines
WITH filled AS (
    SELECT source_code, response_id, max(try_cast(days.text AS DATE)) AS last_date
    FROM json_cells AS days JOIN json_cells AS means USING (source_code, response_id, cell_index)
    WHERE days.variable = 'time' AND regexp_full_match(days.text, '\d{4}-\d\d-\d\d')
      AND means.variable = 'temperature_2m_mean' AND means.kind <> 'NULL'
    GROUP BY ALL
)
SELECT source_code, response_id AS delivery_id, load_id, station_id, last_date
FROM judged_documents LEFT JOIN filled USING (source_code, response_id)
WHERE source_code = 'grid' AND is_valid
UNION ALL
SELECT 'station', file_id, load_id, station_id,
       (SELECT max(obs_date) FROM csv_lines WHERE file_id = files.file_id AND has_temp AND obs_date < fetch_date)
FROM valid_files AS files
