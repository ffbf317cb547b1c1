WITH training AS (
    SELECT queue_id, feature, count(*) AS train_rows, avg(amount) AS train_mean, min(amount) AS train_min,
           max(amount) AS train_max
    FROM feature_values WHERE split = 'train' GROUP BY queue_id, feature
)
SELECT queue_id, feature, train_rows, count(*) AS test_rows, train_mean, train_min, train_max, avg(amount) AS test_mean,
       count(*) FILTER (train_min - amount > 1e-6 OR amount - train_max > 1e-6) AS outside_rows
FROM training JOIN feature_values USING (queue_id, feature)
WHERE split = 'test'
GROUP BY ALL
