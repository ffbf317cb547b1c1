WITH lagged AS (
    SELECT *, unnest(range(1, 22))::INT AS lag_days FROM calls_load
), pairs AS (
    SELECT l.queue_id, 'calls' AS source, lag_days, l.calls, e.calls AS earlier
    FROM lagged l LEFT JOIN calls_load e ON e.queue_id = l.queue_id AND e.date = l.date - lag_days
    UNION ALL
    SELECT l.queue_id, 'total_reservations', lag_days, l.calls, e.total_reservations
    FROM lagged l LEFT JOIN reservations_load e ON e.market_id = l.market_id AND e.date = l.date - lag_days
)
SELECT queue_id, source, lag_days, count(calls) FILTER (earlier IS NOT NULL) AS n,
       nullif(corr(calls, earlier), 'NaN'::DOUBLE) AS correlation
FROM pairs
GROUP BY queue_id, source, lag_days
