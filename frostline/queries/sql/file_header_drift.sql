-- uses: valid_files
WITH paired AS (
    SELECT *, lag(file_id) OVER versions AS previous_file_id, lag(header) OVER versions AS old_header
    FROM valid_files
    WINDOW versions AS (PARTITION BY station_id, file_year ORDER BY fetched_at, file_id)
), compared AS (
    SELECT file_id, station_id, file_year, previous_file_id,
           list_sort(list_distinct([name FOR name IN header IF NOT list_contains(old_header, name)])) AS added,
           list_sort(list_distinct([name FOR name IN old_header IF NOT list_contains(header, name)])) AS removed
    FROM paired
    WHERE header <> old_header
)
SELECT *, len(added || removed) = 0 AS reordered FROM compared
