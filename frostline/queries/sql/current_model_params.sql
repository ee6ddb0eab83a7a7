-- uses: latest_evaluations
SELECT station_id, model_run_id,
       coalesce(try_cast(json_extract_string(doc, '$.models.ridge.alpha') AS DOUBLE), 10) AS ridge_alpha,
       coalesce(try_cast(json_extract_string(doc, '$.models.boosted.num_leaves') AS INT), 15) AS num_leaves,
       coalesce(try_cast(json_extract_string(doc, '$.models.boosted.learning_rate') AS DOUBLE), 0.03) AS learning_rate,
       [coalesce(try_cast(json_extract_string(doc, '/models/boosted/n_estimators/' || horizon) AS INT), 400)
        FOR horizon IN range(1, 8)] AS trees,
       json_extract_string(doc, ['$.validation_from', '$.test_from', '$.bias_period_from', '$.bias_period_to'])
           IS DISTINCT FROM ['2019-01-01', '2022-01-01', '1991-01-01', '2018-12-31']
       OR list_sort(json_keys(doc, '$.models')) IS DISTINCT FROM ['boosted', 'climatology', 'persistence', 'ridge']
           AS is_stale
FROM (SELECT station_id FROM station_listings UNION SELECT station_id FROM model_runs)
LEFT JOIN latest_evaluations USING (station_id)
