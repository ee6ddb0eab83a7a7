-- uses: csv_lines
WITH outlines AS (
    SELECT file_id, count(*)::INT AS lines, bool_or(len(cells) <> len(header)) AS ragged,
           bool_or(has_temp AND obs_date IS NULL) AS undated
    FROM csv_lines
    GROUP BY ALL
), judged AS (
    SELECT *, if(content = '', [], string_split(regexp_split_to_array(content, '\r?\n')[1], ',')) AS header,
           CASE WHEN content = '' THEN 'empty'
                WHEN NOT list_has_all(header, ['year', 'month', 'day', 'temp', 'tmin', 'tmax', 'prcp'])
                    THEN 'missing_column'
                WHEN ragged THEN 'wrong_width'
                WHEN undated THEN 'bad_date' END AS validation_error
    FROM station_files LEFT JOIN outlines USING (file_id)
)
SELECT file_id, station_id, file_year, validation_error IS NULL AS is_valid, validation_error, header,
       if(is_valid, coalesce(lines, 0), 0) AS row_count
FROM judged
