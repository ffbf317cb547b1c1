SELECT queue_id, date,
       lag(calls, 13) OVER by_date AS calls_day_1, lag(calls, 12) OVER by_date AS calls_day_2,
       lag(calls, 11) OVER by_date AS calls_day_3, lag(calls, 10) OVER by_date AS calls_day_4,
       lag(calls, 9) OVER by_date AS calls_day_5, lag(calls, 8) OVER by_date AS calls_day_6,
       lag(calls, 7) OVER by_date AS calls_day_7, calls AS calls_day_14, weekday
FROM calls_load
WINDOW by_date AS (PARTITION BY queue_id ORDER BY date)
QUALIFY day_no >= 13
