SELECT market_id, date_trunc('week', date)::DATE AS week_start, count(DISTINCT queue_id) AS queues,
       count(*) AS queue_days, sum(calls)::BIGINT AS calls
FROM calls_load
WHERE market_id IS NOT NULL AND calls IS NOT NULL
GROUP BY market_id, week_start
