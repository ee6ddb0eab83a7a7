SELECT station_id, rule_code, result_id, target_table, severity, status, failed_rows,
       status IN ('failed', 'error') AS is_violation,
       row_number() OVER (PARTITION BY station_id ORDER BY failed_rows DESC, rule_code)::INT AS place
FROM (FROM check_results QUALIFY result_id = max(result_id) OVER (PARTITION BY station_id, rule_code))
