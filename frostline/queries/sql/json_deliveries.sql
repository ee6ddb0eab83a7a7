-- The deliveries of both JSON feeds, with what was requested and the payload as JSON, if it is any.
WITH shared AS (
    SELECT ['weather_code', 'temperature_2m_mean', 'temperature_2m_min', 'temperature_2m_max', 'precipitation_sum',
            'rain_sum', 'snowfall_sum', 'wind_speed_10m_max', 'wind_gusts_10m_max', 'wind_direction_10m_dominant',
            'relative_humidity_2m_mean', 'pressure_msl_mean', 'cloud_cover_mean'] AS names
), delivered AS (
    SELECT 'grid' AS source_code, response_id, load_id, station_id, period_from, period_to, fetched_at, payload,
           (FROM shared) || ['apparent_temperature_mean', 'precipitation_hours', 'shortwave_radiation_sum',
                             'dew_point_2m_mean', 'snow_depth_max'] AS required
    FROM grid_responses
    UNION ALL
    SELECT 'forecast', response_id, load_id, station_id, issue_date, issue_date + 7, fetched_at, payload,
           (FROM shared) || ['precipitation_probability_max']
    FROM forecast_responses
)
SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM delivered
