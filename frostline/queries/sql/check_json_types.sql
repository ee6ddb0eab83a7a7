-- uses: json_cells
SELECT response_id, station_id, variable, cell_index, if(kind = 'VARCHAR', 'string', lower(kind)) AS json_type,
       CASE WHEN kind IN ('VARCHAR', 'BOOLEAN') THEN text END AS value
FROM json_cells
WHERE source_code = 'grid' AND variable <> 'time' AND kind IN ('VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT')
