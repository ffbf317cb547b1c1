SELECT queue_id, date, c.market_id, c.calls, c.weekday,
       CASE WHEN t.record_id IS NULL THEN 'insert'
            WHEN c.market_id IS DISTINCT FROM t.market_id OR c.calls IS DISTINCT FROM t.calls
                 OR c.weekday IS DISTINCT FROM t.weekday THEN 'update'
            ELSE 'keep' END AS action,
       t.calls AS previous_calls
FROM calls_csv_ingest c LEFT JOIN calls_load t USING (queue_id, date)
UNION ALL
SELECT queue_id, date, market_id, calls, weekday, 'keep', calls
FROM calls_load ANTI JOIN calls_csv_ingest USING (queue_id, date)
