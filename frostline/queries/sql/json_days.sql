-- The valid documents of both feeds as typed days.
-- uses: json_cells
WITH days AS (
    SELECT source_code, response_id, try_cast(text AS DATE) AS day, max(cell_index) AS cell_index
    FROM json_cells
    WHERE variable = 'time' AND regexp_full_match(text, '\d{4}-\d\d-\d\d') AND day IS NOT NULL
    GROUP BY ALL
), numbers AS (
    SELECT *, CASE WHEN regexp_full_match(text, '\s*-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\s*') THEN text END AS number,
           try_cast(number AS DECIMAL(18, 6)) AS plain,
           try_cast(round(plain) AS INT) AS whole,
           (sign(plain) * ((abs(plain::DECIMAL(30, 6) * 1000000)::HUGEINT + 180000) // 360000) * 0.1)::DECIMAL(18, 6)
               AS ms,
           try_cast(round(plain::DECIMAL(30, 6) * 100, 1) AS DECIMAL(18, 6)) AS cm
    FROM json_cells JOIN days USING (source_code, response_id, cell_index)
)
SELECT source_code, response_id, station_id, day,
       max(whole) FILTER (variable = 'weather_code') AS weather_code,
       max(plain) FILTER (variable = 'temperature_2m_mean') AS temp_mean,
       max(plain) FILTER (variable = 'temperature_2m_min') AS temp_min,
       max(plain) FILTER (variable = 'temperature_2m_max') AS temp_max,
       max(plain) FILTER (variable = 'apparent_temperature_mean') AS apparent_temp_mean,
       max(plain) FILTER (variable = 'precipitation_sum') AS precip_mm,
       max(whole) FILTER (variable = 'precipitation_probability_max') AS precip_prob_pct,
       max(plain) FILTER (variable = 'rain_sum') AS rain_mm,
       max(plain) FILTER (variable = 'snowfall_sum') AS snowfall_cm,
       max(plain) FILTER (variable = 'precipitation_hours') AS precip_hours,
       max(ms) FILTER (variable = 'wind_speed_10m_max') AS wind_speed_ms,
       max(ms) FILTER (variable = 'wind_gusts_10m_max') AS wind_gust_ms,
       max(whole) FILTER (variable = 'wind_direction_10m_dominant') AS wind_dir_deg,
       max(plain) FILTER (variable = 'shortwave_radiation_sum') AS radiation_mj_m2,
       max(whole) FILTER (variable = 'relative_humidity_2m_mean') AS humidity_pct,
       max(plain) FILTER (variable = 'pressure_msl_mean') AS pressure_hpa,
       max(whole) FILTER (variable = 'cloud_cover_mean') AS cloud_cover_pct,
       max(plain) FILTER (variable = 'dew_point_2m_mean') AS dew_point_c,
       max(cm) FILTER (variable = 'snow_depth_max') AS snow_depth_cm
FROM numbers
GROUP BY ALL
