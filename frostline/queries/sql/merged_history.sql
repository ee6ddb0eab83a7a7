-- The fact history after the merge, with the version ids that it had before.
-- uses: golden_record, station_dim_history
WITH newest_open AS (
    FROM daily_facts WHERE valid_to IS NULL
    QUALIFY version_id = max(version_id) OVER (PARTITION BY station_id, obs_date)
), changed AS (
    SELECT * EXCLUDE (response_id, file_id, row_hash) FROM golden_record
    EXCEPT
    SELECT * EXCLUDE (version_id, station_key, response_id, file_id, valid_from, valid_to) FROM newest_open
), marked AS (
    SELECT *, if(valid_to IS NULL AND (station_id, obs_date) IN (SELECT (station_id, obs_date) FROM changed),
                 'closed', 'kept') AS change
    FROM daily_facts
)
SELECT * REPLACE (if(change = 'closed', TIMESTAMPTZ '2023-02-10 12:00:00+00', valid_to) AS valid_to) FROM marked
UNION ALL BY NAME
SELECT golden_record.* EXCLUDE (row_hash), station_key, TIMESTAMPTZ '2023-02-10 12:00:00+00' AS valid_from,
       'inserted' AS change
FROM golden_record
SEMI JOIN changed USING (station_id, obs_date)
LEFT JOIN (FROM station_dim_history WHERE valid_to IS NULL) USING (station_id)
