SELECT c.queue_id, c.date, c.calls,
       max(e.calls) FILTER (c.date - e.date = 7) AS lag_7,
       count(e.calls) FILTER (c.date - e.date < 7) AS days_7,
       avg(e.calls) FILTER (c.date - e.date < 7) AS mean_7,
       max(e.calls) FILTER (c.date - e.date = 14) AS lag_14,
       count(e.calls) FILTER (c.date - e.date < 14) AS days_14,
       avg(e.calls) FILTER (c.date - e.date < 14) AS mean_14,
       max(e.calls) FILTER (c.date - e.date = 21) AS lag_21,
       count(e.calls) FILTER (c.date - e.date < 21) AS days_21,
       avg(e.calls) FILTER (c.date - e.date < 21) AS mean_21
FROM (SELECT *, date - unnest(range(22))::INT AS earlier FROM calls_load) c
JOIN calls_load e ON e.queue_id = c.queue_id AND e.date = c.earlier
GROUP BY c.queue_id, c.date, c.calls
