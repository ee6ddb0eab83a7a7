-- uses: current_days
SELECT station_id, obs_date, version_id IS NULL AS is_gap, temp_mean::DOUBLE AS temp_mean, temp_min::DOUBLE AS temp_min,
       temp_max::DOUBLE AS temp_max, precip_mm::DOUBLE AS precip_mm, pressure_hpa::DOUBLE AS pressure_hpa,
       humidity_pct::DOUBLE AS humidity_pct, cloud_cover_pct::DOUBLE AS cloud_cover_pct,
       wind_speed_ms::DOUBLE AS wind_speed_ms, snow_depth_cm::DOUBLE AS snow_depth_cm,
       dew_point_c::DOUBLE AS dew_point_c
FROM (SELECT station_id, unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
      FROM current_days GROUP BY station_id)
LEFT JOIN current_days USING (station_id, obs_date)
