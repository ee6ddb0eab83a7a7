-- Every current day with each day of the year in whose pool it lies.
-- uses: current_days
SELECT station_id, slot::INT AS day_of_year, obs_date, temp_mean, temp_min, temp_max, precip_mm
FROM current_days
JOIN generate_series(1, 366) AS ring(slot)
    ON least(abs(slot - dayofyear(obs_date)), 366 - abs(slot - dayofyear(obs_date))) <= 7
