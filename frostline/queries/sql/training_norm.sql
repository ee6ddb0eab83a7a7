-- uses: day_pools
SELECT station_id, cutoff, day_of_year, count(*) AS days, avg(temp_mean) AS norm
FROM day_pools JOIN (VALUES (DATE '2019-01-01'), (DATE '2022-01-01')) AS cutoffs(cutoff) ON obs_date < cutoff
GROUP BY ALL
