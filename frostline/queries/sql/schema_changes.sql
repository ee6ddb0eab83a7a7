-- uses: schema_sightings
WITH debuts AS (
    SELECT *, lag(names) OVER in_order AS old_names, lag(entries) OVER in_order AS old_entries
    FROM schema_sightings
    WINDOW in_order AS (PARTITION BY source_code, station_id ORDER BY fetched_at, delivery_id)
    QUALIFY row_number() OVER (PARTITION BY source_code, station_id, fields ORDER BY fetched_at, delivery_id) = 1
), compared AS (
    SELECT source_code, delivery_id, station_id, fetched_at,
           list_sort(list_distinct([name FOR name IN names IF NOT list_contains(old_names, name)])) AS added,
           list_sort(list_distinct([name FOR name IN old_names IF NOT list_contains(names, name)])) AS removed,
           list_sort([name FOR name IN names
                      IF entries[list_position(names, name)] <> old_entries[list_position(old_names, name)]])
               AS unit_changes
    FROM debuts
    WHERE old_names IS NOT NULL
)
SELECT *, len(added || removed || unit_changes) = 0 AS reordered FROM compared
