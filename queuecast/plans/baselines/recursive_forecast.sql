WITH RECURSIVE steps AS (
    SELECT queue_id, 0 AS step, max(date) AS last_date, list(calls::DOUBLE ORDER BY date) AS recent
    FROM (SELECT * FROM calls_load QUALIFY row_number() OVER (PARTITION BY queue_id ORDER BY date DESC) <= 21)
    GROUP BY queue_id HAVING count(calls) = 21
    UNION ALL
    SELECT queue_id, step + 1, last_date, list_append(recent[2:], (recent[15] + recent[8] + recent[1]) / 3)
    FROM steps WHERE step < 56
)
SELECT queue_id, step, last_date + step AS date, recent[21] AS prediction FROM steps WHERE step > 0
