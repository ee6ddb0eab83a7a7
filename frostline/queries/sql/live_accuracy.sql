-- uses: forecast_errors
SELECT station_id, model_code, count(*) AS n,
       ((((sum(abs_error) * 1000)::HUGEINT // count(*) + 5) // 10) * 0.01)::DECIMAL(18, 6) AS mae
FROM forecast_errors
GROUP BY ALL
