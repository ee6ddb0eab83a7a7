WITH core AS (
    SELECT station_id, obs_date FROM daily_facts WHERE valid_to IS NULL
), mart AS (
    SELECT station_id, obs_date FROM daily_facts
    WHERE valid_from <= TIMESTAMPTZ '2023-02-01 00:00:00+00'
      AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2023-02-01 00:00:00+00')
)
SELECT *, 'missing_in_mart' AS problem FROM (FROM core EXCEPT FROM mart)
UNION ALL
SELECT *, 'missing_in_core' FROM (FROM mart EXCEPT FROM core)
