-- The failed rows of every rule that has any, per station. Rules on the keys of freshly built tables never have.
-- uses: check_grid_not_empty, check_json_types, check_csv_types, check_weather_codes, check_feed_ranges
-- uses: quarantined_temperatures, check_current_versions, check_fact_fields, check_station_references, check_lineage
-- uses: check_missing_dates, check_freshness, check_sources_agree, check_temperature_jumps, check_schema_changed
-- uses: check_forecast_range
WITH violations(station_id, rule_code, severity, weight) AS (
    SELECT station_id, 'grid_not_empty', 'critical', 1 FROM check_grid_not_empty
    UNION ALL SELECT station_id, 'raw_grid_types', 'warning', 1 FROM check_json_types
    UNION ALL SELECT station_id, 'raw_station_types', 'warning', 1 FROM check_csv_types
    UNION ALL SELECT station_id, 'weather_code_known', 'warning', 1 FROM check_weather_codes
    UNION ALL SELECT station_id, feed || '_values_allowed', 'warning', 1 FROM check_feed_ranges
    UNION ALL SELECT station_id, rule_code, 'quarantine', 1 FROM quarantined_temperatures
    UNION ALL SELECT station_id, 'fact_one_current_version', 'critical', 1 FROM check_current_versions
    UNION ALL SELECT station_id, rule_code, 'critical', 1 FROM check_fact_fields
    UNION ALL SELECT station_id, 'fact_station_ref', 'critical', 1 FROM check_station_references
    UNION ALL SELECT station_id, 'fact_raw_ref', 'critical', 1 FROM check_lineage
    UNION ALL SELECT station_id, 'fact_dates_complete', 'warning', days FROM check_missing_dates
    UNION ALL SELECT station_id, rule_code, 'warning', 1 FROM check_freshness
    UNION ALL SELECT station_id, 'sources_agree', 'warning', 1 FROM check_sources_agree
    UNION ALL SELECT station_id, 'temp_jump', 'warning', 1 FROM check_temperature_jumps
    UNION ALL SELECT station_id, 'source_schema_changed', 'warning', 1 FROM check_schema_changed
    UNION ALL SELECT station_id, 'model_forecast_range', 'warning', 1 FROM check_forecast_range
)
SELECT station_id, rule_code, severity, sum(weight)::BIGINT AS failed_rows FROM violations GROUP BY ALL
