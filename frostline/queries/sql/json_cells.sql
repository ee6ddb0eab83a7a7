-- Every element of every daily array of the valid documents.
-- uses: judged_documents
WITH arrays AS (
    SELECT source_code, response_id, station_id, member.key AS variable, json_extract(member.value, '$[*]') AS cells
    FROM (FROM judged_documents WHERE is_valid), json_each(doc, '$.daily') AS member
    WHERE member.type = 'ARRAY'
), elements AS (
    SELECT * EXCLUDE (cells), generate_subscripts(cells, 1)::INT - 1 AS cell_index, unnest(cells) AS cell FROM arrays
)
SELECT * EXCLUDE (cell), json_type(cell) AS kind, json_extract_string(cell, '$') AS text FROM elements
