-- The schema that each delivery shows; entries are its names with their units.
-- uses: json_deliveries
WITH variables AS (
    SELECT source_code, response_id, load_id, station_id, fetched_at, json_extract(doc, '$.daily_units') AS units,
           unnest(json_keys(doc, '$.daily')) AS name
    FROM json_deliveries
), sighted AS (
    SELECT source_code, response_id AS delivery_id, load_id, station_id, fetched_at, list(name ORDER BY name) AS names,
           list(concat_ws('=', name, json_extract_string(units, '/' || name)) ORDER BY name) AS entries
    FROM variables
    GROUP BY ALL
    UNION ALL
    SELECT 'station', file_id, load_id, station_id, fetched_at,
           string_split(regexp_split_to_array(content, '\r?\n')[1], ',') AS names, names
    FROM station_files
    WHERE names <> ['']
)
SELECT *, array_to_string(entries, ',') AS fields FROM sighted
