-- The lines of the uploaded files that carry data, with the reason for rejecting them or null.
WITH files AS (
    SELECT DISTINCT file_id, queue_id, market_id,
           'date;calls;weekday' AS header,
           regexp_split_to_array(regexp_replace(coalesce(body, ''), '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM call_files
), numbered AS (
    SELECT * EXCLUDE (lines), lines[1] = header AS has_header,
           generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line_text
    FROM files
), parsed AS (
    SELECT *, string_split(line_text, ';') AS fields,
           CASE WHEN regexp_full_match(fields[1], '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') AND fields[1] NOT LIKE '%-0000'
                THEN try_strptime(fields[1], '%d-%m-%Y')::DATE END AS date
    FROM numbered
    WHERE CASE WHEN has_header THEN line_text NOT IN ('', header) ELSE line_no = 1 END
)
SELECT *,
       CASE WHEN NOT has_header THEN 'bad_header'
            WHEN len(fields) <> 3 THEN 'field_count'
            WHEN date IS NULL THEN 'bad_date'
            WHEN NOT list_bool_and([regexp_full_match(f, '(-?[0-9]{1,9})?') FOR f IN fields[2:]]) THEN 'bad_number'
       END AS reason
FROM parsed
