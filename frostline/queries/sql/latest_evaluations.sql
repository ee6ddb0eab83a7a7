-- Each station's last successful evaluation, with its params as JSON, if they are any.
SELECT *, CASE WHEN json_valid(params) THEN params::JSON END AS doc
FROM model_runs
WHERE kind = 'evaluate' AND status = 'success'
QUALIFY model_run_id = max(model_run_id) OVER (PARTITION BY station_id)
