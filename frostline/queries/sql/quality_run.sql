-- uses: rule_violations
SELECT station_id, 32 - count(rule_code)::INT AS passed, count(*) FILTER (severity = 'warning')::INT AS warnings,
       count(*) FILTER (severity = 'critical')::INT AS critical,
       count(*) FILTER (severity = 'quarantine')::INT AS quarantine_rules,
       coalesce(sum(failed_rows) FILTER (severity = 'quarantine'), 0)::BIGINT AS quarantined_rows,
       critical > 0 AS blocking
FROM (SELECT DISTINCT station_id FROM station_listings) LEFT JOIN rule_violations USING (station_id)
GROUP BY station_id
