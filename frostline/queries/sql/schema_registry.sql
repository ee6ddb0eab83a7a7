-- uses: schema_sightings
SELECT source_code, station_id, fields, md5(fields) AS schema_hash, count(*) AS times_seen,
       min(fetched_at) AS first_seen_at, first(load_id ORDER BY fetched_at, delivery_id) AS first_load_id,
       max(fetched_at) AS last_seen_at, last(load_id ORDER BY fetched_at, delivery_id) AS last_load_id
FROM schema_sightings
GROUP BY ALL
