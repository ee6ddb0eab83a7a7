-- uses: source_health, latest_check_results, current_days
SELECT station_id, count(*) FILTER (status IN ('success', 'skipped'))::INT AS sources_ok, 3 AS sources_total,
       (SELECT count(*)::INT FROM latest_check_results WHERE station_id = health.station_id AND is_violation)
           AS rules_violated,
       (SELECT max(obs_date) FROM current_days WHERE station_id = health.station_id) AS last_actual
FROM source_health AS health
GROUP BY station_id
