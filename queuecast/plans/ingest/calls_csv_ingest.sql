SELECT queue_id, date, market_id, try_cast(fields[2] AS BIGINT) AS calls, try_cast(fields[3] AS INT) AS weekday, file_id
FROM call_lines
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY queue_id, date ORDER BY file_id DESC, line_no DESC) = 1
