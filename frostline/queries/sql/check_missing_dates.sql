WITH present AS (
    SELECT station_id, obs_date FROM daily_facts WHERE valid_to IS NULL
), missing AS (
    SELECT station_id, unnest(generate_series(DATE '1991-01-01', max(obs_date), INTERVAL 1 DAY))::DATE AS day
    FROM present GROUP BY station_id
    EXCEPT
    FROM present
)
SELECT station_id, min(day) AS gap_from, max(day) AS gap_to, count(*)::INT AS days
FROM (SELECT *, day - row_number() OVER (PARTITION BY station_id ORDER BY day)::INT AS gap FROM missing)
GROUP BY station_id, gap
