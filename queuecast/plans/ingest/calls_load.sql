SELECT queue_id, date, market_id, calls, weekday, record_id,
       row_number() OVER (PARTITION BY queue_id ORDER BY date) - 1 AS day_no
FROM (SELECT * FROM call_reports WHERE date IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY queue_id, date ORDER BY record_id DESC) = 1)
