WITH wanted AS (
    SELECT queue_id, date, calls AS label, unnest([1, 2, 3, 4, 5, 6, 7]) AS j FROM calls_load
), known AS (
    SELECT w.*, r.calls AS known_calls, f.calls AS final_calls
    FROM wanted w
    LEFT JOIN call_reports r ON r.queue_id = w.queue_id AND r.date = w.date - (14 - j)
                            AND r.received_at < w.date - 6 + INTERVAL 12 HOUR
    LEFT JOIN calls_load f ON f.queue_id = w.queue_id AND f.date = w.date - (14 - j)
    QUALIFY row_number() OVER (PARTITION BY w.queue_id, w.date, j ORDER BY r.record_id DESC) = 1
)
SELECT queue_id, date, label,
       max(known_calls) FILTER (j = 1) AS calls_day_1,
       max(known_calls) FILTER (j = 2) AS calls_day_2,
       max(known_calls) FILTER (j = 3) AS calls_day_3,
       max(known_calls) FILTER (j = 4) AS calls_day_4,
       max(known_calls) FILTER (j = 5) AS calls_day_5,
       max(known_calls) FILTER (j = 6) AS calls_day_6,
       max(known_calls) FILTER (j = 7) AS calls_day_7,
       count(*) FILTER (known_calls IS DISTINCT FROM final_calls)::INT AS revised
FROM known
GROUP BY queue_id, date, label
