-- uses: csv_lines, newest_files
WITH lines AS (
    SELECT *, [CASE WHEN regexp_full_match(cell, '\s*-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\s*')
                    THEN try_cast(cell AS DECIMAL(18, 6)) END FOR cell IN cells] AS numbers
    FROM csv_lines SEMI JOIN newest_files USING (file_id)
    WHERE obs_date < fetch_date
    QUALIFY row_number() OVER (PARTITION BY station_id, obs_date ORDER BY fetched_at DESC, file_id DESC,
    line_no DESC) = 1
)
SELECT station_id, obs_date, file_id, fetched_at,
       numbers[list_position(header, 'temp')] AS temp_mean,
       numbers[list_position(header, 'tmin')] AS temp_min,
       numbers[list_position(header, 'tmax')] AS temp_max,
       numbers[list_position(header, 'prcp')] AS precip_mm,
       numbers[list_position(header, 'snwd')] AS snow_depth_cm,
       (sign(kmh) * ((abs(kmh * 1000000)::HUGEINT + 180000) // 360000) * 0.1)::DECIMAL(18, 6) AS wind_speed_ms,
       numbers[list_position(header, 'pres')] AS pressure_hpa,
       try_cast(round(numbers[list_position(header, 'rhum')]) AS INT) AS humidity_pct,
       try_cast(round(numbers[list_position(header, 'cldc')]) AS INT) AS cloud_cover_okta,
       nullif(cells[list_position(header, 'temp_source')], '') AS temp_source,
       nullif(cells[list_position(header, 'prcp_source')], '') AS precip_source,
       temp_source IS NOT DISTINCT FROM 'nwp_model' AS is_model_temp
FROM (SELECT *, numbers[list_position(header, 'wspd')]::DECIMAL(30, 6) AS kmh FROM lines)
