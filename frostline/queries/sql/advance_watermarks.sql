-- uses: mark_candidates, logged_marks
WITH best AS (
    FROM mark_candidates
    QUALIFY row_number() OVER (PARTITION BY source_code, station_id ORDER BY last_date DESC, load_id) = 1
)
SELECT source_code, station_id, mark AS previous_mark, greatest(mark, last_date) AS loaded_until,
       CASE WHEN mark IS NULL OR last_date > mark THEN load_id END AS load_id
FROM logged_marks FULL JOIN best USING (source_code, station_id)
