SELECT station_id, transform_run_id, count(*) AS checks, count(*) FILTER (status = 'passed') AS passed,
       count(*) FILTER (status = 'failed' AND severity = 'warning') AS warnings,
       coalesce(sum(failed_rows) FILTER (status = 'failed' AND severity = 'quarantine'), 0)::BIGINT AS quarantined_rows,
       count(*) FILTER (status = 'failed' AND severity = 'critical') AS critical,
       count(*) FILTER (status = 'error') AS errors, count(*) FILTER (status = 'skipped') AS skipped,
       critical + errors > 0 AS blocking,
       coalesce(list_sort(list(DISTINCT rule_code)
                          FILTER (status = 'error' OR (status = 'failed' AND severity = 'critical'))), [])
                              AS blocking_rules
FROM check_results
WHERE transform_run_id IS NOT NULL
GROUP BY station_id, transform_run_id
