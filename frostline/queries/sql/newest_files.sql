-- The newest valid file of each station and year.
-- uses: valid_files
SELECT file_id FROM valid_files
QUALIFY row_number() OVER (PARTITION BY station_id, file_year ORDER BY fetched_at DESC, file_id DESC) = 1
