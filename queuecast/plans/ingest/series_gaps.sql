WITH series AS (
    SELECT 'calls' AS source, queue_id AS series_id, date, calls AS amount FROM calls_load
    UNION ALL
    SELECT 'reservations', market_id, date, total_reservations FROM reservations_load
), gaps AS (
    SELECT source, series_id, date + 1 AS gap_start,
           lead(date) OVER (PARTITION BY source, series_id ORDER BY date) - 1 AS gap_end
    FROM series
    WHERE amount IS NOT NULL
    QUALIFY gap_end >= gap_start
)
SELECT g.*, gap_end - gap_start + 1 AS gap_days, count(s.date) AS null_rows
FROM gaps g
LEFT JOIN series s ON s.source = g.source AND s.series_id = g.series_id AND s.date BETWEEN gap_start AND gap_end
GROUP BY ALL
