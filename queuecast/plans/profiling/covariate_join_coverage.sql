SELECT market_id, date_trunc('month', date)::DATE AS month_start, count(DISTINCT queue_id) AS queues,
       count(queue_id) AS call_rows, count(DISTINCT r.record_id) AS reservation_rows,
       count(queue_id) FILTER (r.record_id IS NOT NULL) AS matched_rows,
       count(*) FILTER (queue_id IS NULL) AS unused_reservation_rows,
       coalesce(sum(calls) FILTER (r.record_id IS NULL), 0)::BIGINT AS lost_calls
FROM calls_load c FULL JOIN reservations_load r USING (market_id, date)
WHERE market_id IS NOT NULL
GROUP BY market_id, month_start
