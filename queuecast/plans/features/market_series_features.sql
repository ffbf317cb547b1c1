WITH totals AS (
    SELECT market_id, date, count(calls) AS queues, sum(calls)::BIGINT AS calls
    FROM calls_load WHERE market_id IS NOT NULL GROUP BY market_id, date
)
SELECT * FROM {{window_features series=totals key=market_id value=calls shift=0}}
