-- The parsed days of both feeds, with the temperature rules that each breaks.
-- uses: latest_grid_days, parse_station_days
SELECT *, (temp_mean < -50 OR temp_mean > 45 OR temp_min < -55 OR temp_max > 50) IS TRUE AS out_of_range,
       (temp_min - 0.5 > temp_mean OR temp_mean - 0.5 > temp_max) IS TRUE AS out_of_order
FROM (SELECT 'grid' AS feed, *, false AS is_model_temp FROM latest_grid_days
      UNION ALL BY NAME
      SELECT 'station' AS feed, * FROM parse_station_days)
