-- uses: latest_evaluations
SELECT station_id, model_code, split, horizon, n, mae, rmse, bias, threshold_accuracy, model_run_id,
       finished_at AS evaluated_at, starts[1] AS validation_from, starts[2] AS test_from, data_until
FROM (SELECT *, [CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN try_cast(text AS DATE) END
                 FOR text IN json_extract_string(doc, ['$.validation_from', '$.test_from'])] AS starts
      FROM latest_evaluations)
JOIN model_metrics USING (model_run_id)
