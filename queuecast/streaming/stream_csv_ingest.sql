SELECT file_id, line_no, queue_id, market_id, date, try_cast(fields[2] AS BIGINT) AS calls,
       try_cast(fields[3] AS INT) AS weekday
FROM call_lines
WHERE reason IS NULL
