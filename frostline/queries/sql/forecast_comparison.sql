-- uses: forecast_mart
PIVOT (FROM forecast_mart WHERE model_code IN ('provider', 'persistence', 'climatology', 'ridge', 'boosted'))
ON model_code IN ('provider', 'persistence', 'climatology', 'ridge', 'boosted')
USING max(temp_mean)
GROUP BY station_id, target_date
