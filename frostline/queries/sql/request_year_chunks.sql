SELECT load_id, source_code, station_id, chunk_year::INT AS chunk_year,
       greatest(period_from, make_date(chunk_year, 1, 1)) AS chunk_from,
       least(period_to, make_date(chunk_year, 12, 31)) AS chunk_to
FROM load_log, generate_series(year(period_from), year(period_to)) AS years(chunk_year)
WHERE source_code IN ('grid', 'station') AND period_from <= period_to
