-- uses: clean_days
WITH bounds(feed, name, low, high) AS (
    VALUES ('grid', 'humidity_pct', 0, 100), ('grid', 'pressure_hpa', 940, 1070), ('grid', 'cloud_cover_pct', 0, 100),
           ('grid', 'wind_dir_deg', 0, 360), ('grid', 'precip_mm', 0, NULL), ('grid', 'snowfall_cm', 0, NULL),
           ('grid', 'wind_speed_ms', 0, NULL),
           ('station', 'humidity_pct', 0, 100), ('station', 'pressure_hpa', 940, 1070),
           ('station', 'cloud_cover_okta', 0, 8), ('station', 'precip_mm', 0, 300), ('station', 'snow_depth_cm', 0, 150)
), measured AS (
    UNPIVOT clean_days
    ON humidity_pct, pressure_hpa, cloud_cover_pct, wind_dir_deg, precip_mm, snowfall_cm, wind_speed_ms,
       cloud_cover_okta, snow_depth_cm
)
SELECT feed, station_id, obs_date, list(name ORDER BY name) AS bad_columns
FROM measured JOIN bounds USING (feed, name)
WHERE value < low OR value > high
GROUP BY ALL
