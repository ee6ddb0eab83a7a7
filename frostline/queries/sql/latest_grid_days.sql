-- uses: parse_grid_days
SELECT station_id, obs_date, response_id, fetched_at, count(*) OVER (PARTITION BY station_id, obs_date) AS versions,
       * EXCLUDE (station_id, obs_date, response_id, fetched_at)
FROM parse_grid_days
QUALIFY row_number() OVER (PARTITION BY station_id, obs_date ORDER BY fetched_at DESC, response_id DESC) = 1
