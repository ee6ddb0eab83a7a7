-- The station files that are valid, with their header.
-- uses: validate_station_files
SELECT files.* EXCLUDE (content), header
FROM station_files AS files JOIN validate_station_files USING (file_id)
WHERE is_valid
