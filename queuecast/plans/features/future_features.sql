WITH added AS (
    SELECT queue_id, market_id, unnest([1, 2, 3, 4, 5, 6, 7]) AS horizon, date AS last_date
    FROM (SELECT * FROM calls_load QUALIFY date = max(date) OVER (PARTITION BY queue_id))
), extended AS (
    SELECT queue_id, market_id, date, calls, weekday FROM calls_load
    UNION ALL
    SELECT queue_id, market_id, last_date + horizon, NULL, isodow(last_date + horizon)::INT FROM added
)
SELECT f.queue_id, f.market_id, f.date, horizon,
       f.* EXCLUDE (queue_id, market_id, date, calls_day_14, total_reservations)
FROM {{joined_features calls=extended reservations=reservations_load shift=7}} f
JOIN added a ON a.queue_id = f.queue_id AND a.last_date + horizon = f.date
