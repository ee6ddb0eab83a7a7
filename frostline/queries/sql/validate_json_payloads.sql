-- uses: json_deliveries
WITH opened AS (
    SELECT *, json_extract(doc, '$.daily') AS daily, json_array_length(doc, '$.daily.time')::INT AS days,
           [CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN try_cast(text AS DATE) END
            FOR text IN json_extract_string(doc, ['$.daily.time[0]', '$.daily.time[#-1]'])] AS ends
    FROM json_deliveries
), judged AS (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'not_json'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN json_extract(doc, '$.error')::VARCHAR NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{}')
            THEN 'source_error'
        WHEN json_type(daily) IS DISTINCT FROM 'OBJECT' THEN 'no_daily'
        WHEN coalesce(days, 0) = 0 THEN 'no_time'
        WHEN NOT list_has_all(json_keys(daily), required) THEN 'missing_variable'
        WHEN len([name FOR name IN required IF json_array_length(daily, '$.' || name) <> days]) > 0 THEN 'wrong_length'
        WHEN ends[1] IS NULL OR ends[2] IS NULL THEN 'bad_date'
        WHEN ends <> [period_from, period_to] THEN 'wrong_period'
        WHEN days <> period_to - period_from + 1 THEN 'wrong_day_count'
        WHEN json_extract_string(doc, '$.daily_units.temperature_2m_mean') IS DISTINCT FROM '°C' THEN 'wrong_unit'
        END AS validation_error
    FROM opened
)
SELECT source_code, response_id, station_id, validation_error IS NULL AS is_valid, validation_error,
       if(is_valid, days, 0) AS records
FROM judged
