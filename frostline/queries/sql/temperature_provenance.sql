-- uses: current_days
SELECT station_id, year(obs_date)::INT AS year, count(*) AS days, count(*) FILTER (temp_source = 'station') AS observed,
       count(*) FILTER (temp_source = 'grid_adjusted' AND temp_mean_station IS NULL) AS filled_for_gap,
       count(temp_mean_station) FILTER (temp_source = 'grid_adjusted') AS filled_for_model_value
FROM current_days
GROUP BY ALL
