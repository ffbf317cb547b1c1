SELECT market_id, date,
       try_cast(fields[2] AS BIGINT) AS reservations_2months_advance,
       try_cast(fields[3] AS BIGINT) AS total_reservations,
       try_cast(fields[4] AS INT) AS summer_break,
       try_cast(fields[5] AS INT) AS christmas_break,
       try_cast(fields[6] AS INT) AS special_day,
       file_id
FROM reservation_lines
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY market_id, date ORDER BY file_id DESC, line_no DESC) = 1
