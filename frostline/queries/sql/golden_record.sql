-- uses: clean_days, monthly_source_bias
WITH fused AS (
    SELECT coalesce(s.station_id, g.station_id) AS station_id, coalesce(s.obs_date, g.obs_date) AS obs_date,
           if(usable, s.temp_mean, round(g.temp_mean + coalesce(temp_mean_bias, 0), 1))::DECIMAL(18, 6) AS temp_mean,
           if(usable AND s.temp_min IS NOT NULL, s.temp_min,
              round(g.temp_min + coalesce(temp_min_bias, 0), 1))::DECIMAL(18, 6) AS temp_min,
           if(usable AND s.temp_max IS NOT NULL, s.temp_max,
              round(g.temp_max + coalesce(temp_max_bias, 0), 1))::DECIMAL(18, 6) AS temp_max,
           if(usable, 'station', 'grid_adjusted') AS temp_source,
           s.temp_mean AS temp_mean_station, g.temp_mean AS temp_mean_grid,
           if(gauged, s.precip_mm, g.precip_mm) AS precip_mm,
           CASE WHEN gauged THEN 'station' WHEN g.precip_mm IS NOT NULL THEN 'grid' END AS precip_source,
           g.rain_mm, g.snowfall_cm, g.snow_depth_cm, g.wind_speed_ms, g.wind_gust_ms, g.wind_dir_deg, g.pressure_hpa,
           g.humidity_pct, g.cloud_cover_pct, g.dew_point_c, g.radiation_mj_m2, code::INT AS weather_code,
           g.response_id, s.file_id
    FROM (SELECT *, temp_mean IS NOT NULL AND NOT is_model_temp AS usable,
                 precip_mm IS NOT NULL AND precip_source IS DISTINCT FROM 'nwp_model' AS gauged
          FROM clean_days WHERE feed = 'station') AS s
    FULL JOIN (FROM clean_days WHERE feed = 'grid') AS g ON s.station_id = g.station_id AND s.obs_date = g.obs_date
    LEFT JOIN monthly_source_bias AS bias
        ON bias.station_id = g.station_id AND bias.month = month(g.obs_date)
    LEFT JOIN weather_codes ON code = g.weather_code
)
SELECT *, md5(concat_ws('|',
       UNPACK(ifnull(COLUMNS(* EXCLUDE (station_id, obs_date, response_id, file_id))::VARCHAR, ''))))
              AS row_hash
FROM fused
WHERE temp_mean IS NOT NULL AND obs_date >= DATE '1991-01-01'
