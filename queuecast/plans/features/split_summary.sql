WITH stages AS (
    SELECT queue_id, 'raw' AS stage, NULL::DATE AS date FROM call_days
    UNION ALL SELECT queue_id, 'loaded', date FROM calls_load
    UNION ALL SELECT queue_id, 'framed', date FROM supervised_frame
    UNION ALL SELECT queue_id, 'joined', date FROM feature_table
    UNION ALL SELECT queue_id, split, date FROM train_test_table
)
SELECT queue_id, count(*) FILTER (stage = 'loaded') AS days, count(*) FILTER (stage = 'framed') AS framed_rows,
       count(*) FILTER (stage = 'joined') AS joined_rows, count(*) FILTER (stage IN ('train', 'test')) AS complete_rows,
       count(*) FILTER (stage = 'train') AS train_rows, count(*) FILTER (stage = 'test') AS test_rows,
       47 AS n_features, min(date) FILTER (stage = 'test') AS first_test_date, train_rows > 400 AS can_cross_validate
FROM stages
GROUP BY queue_id
