-- Every non-empty line below the header of every station file.
WITH files AS (
    SELECT * EXCLUDE (content), regexp_split_to_array(content, '\r?\n') AS lines FROM station_files
), lines AS (
    SELECT * EXCLUDE (lines), string_split(lines[1], ',') AS header, generate_subscripts(lines, 1)::INT AS line_no,
           unnest(lines) AS line
    FROM files
), split AS (
    SELECT *, string_split(line, ',') AS cells FROM lines WHERE line_no > 1 AND line <> ''
), dated AS (
    SELECT *, [cells[list_position(header, name)] FOR name IN ['year', 'month', 'day']] AS parts FROM split
)
SELECT * EXCLUDE (line, parts), cells[list_position(header, 'temp')] <> '' AS has_temp,
       (timezone('UTC', fetched_at) + INTERVAL 3 HOUR)::DATE AS fetch_date,
       CASE WHEN regexp_full_match(array_to_string(parts, ' '), '0*[1-9][0-9]{0,3} [0-9]+ [0-9]+')
            THEN try(make_date(parts[1]::INT, parts[2]::INT, parts[3]::INT)) END AS obs_date
FROM dated
