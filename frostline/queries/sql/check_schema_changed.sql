-- uses: schema_registry
SELECT source_code, station_id, fields, first_seen_at
FROM schema_registry
QUALIFY first_seen_at > TIMESTAMPTZ '2023-02-03 12:00:00+00'
    AND first_seen_at > min(first_seen_at) OVER (PARTITION BY source_code, station_id) + INTERVAL 24 HOUR
