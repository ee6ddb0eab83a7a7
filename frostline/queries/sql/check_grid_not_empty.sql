-- uses: clean_days
SELECT station_id, count(response_id) AS responses
FROM (SELECT station_id FROM station_listings EXCEPT SELECT station_id FROM clean_days WHERE feed = 'grid')
LEFT JOIN grid_responses USING (station_id)
GROUP BY ALL
