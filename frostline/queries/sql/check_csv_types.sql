-- uses: csv_lines, newest_files
SELECT *
FROM (SELECT file_id, station_id, file_year, line_no, generate_subscripts(cells, 1)::INT AS column_no,
             unnest(header) AS column_name, unnest(cells) AS value
      FROM csv_lines SEMI JOIN newest_files USING (file_id))
WHERE value <> '' AND NOT ends_with(column_name, '_source')
  AND NOT regexp_full_match(value, '\s*-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\s*')
