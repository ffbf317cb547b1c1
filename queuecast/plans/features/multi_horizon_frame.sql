WITH origins AS (
    SELECT queue_id, date, day_no,
           lag(calls, 6) OVER by_date AS calls_day_1, lag(calls, 5) OVER by_date AS calls_day_2,
           lag(calls, 4) OVER by_date AS calls_day_3, lag(calls, 3) OVER by_date AS calls_day_4,
           lag(calls, 2) OVER by_date AS calls_day_5, lag(calls, 1) OVER by_date AS calls_day_6,
           lag(calls, 0) OVER by_date AS calls_day_7
    FROM calls_load
    WINDOW by_date AS (PARTITION BY queue_id ORDER BY date)
    QUALIFY day_no >= 6
)
SELECT o.queue_id, o.date AS origin_date, horizon, t.date AS target_date,
       o.* EXCLUDE (queue_id, date, day_no, horizon), t.calls AS label
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7]) AS horizon FROM origins) o
JOIN calls_load t ON t.queue_id = o.queue_id AND t.day_no = o.day_no + horizon
