WITH marked AS (
    SELECT queue_id, date, calls,
           row_number() OVER (PARTITION BY queue_id ORDER BY date)
               - row_number() OVER (PARTITION BY queue_id, calls ORDER BY date) AS island,
           count(*) OVER around = 14 AND avg(calls) OVER around > 0 AND calls > 3 * avg(calls) OVER around AS is_spike
    FROM calls_load
    WHERE calls IS NOT NULL
    WINDOW around AS (PARTITION BY queue_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 7 FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT queue_id, min(date) AS first_date, max(date) AS last_date, if(count(*) >= 5, 'stuck', 'spike') AS kind,
       count(*) AS days, calls
FROM marked
GROUP BY queue_id, island, calls
HAVING count(*) >= 5 OR bool_or(is_spike)
