-- Each listed station with each source.
SELECT station_id, unnest(['grid', 'forecast', 'station']) AS source_code
FROM (SELECT DISTINCT station_id FROM station_listings)
