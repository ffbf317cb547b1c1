WITH forecasts AS (
    SELECT run_id, n_estimators, queue_id, label, count(*) FILTER (tree_no <= n_estimators) AS trees,
           sum(if(tree_no <= n_estimators, output, 0)) AS prediction
    FROM (SELECT *, unnest([100, 200, 300]) AS n_estimators FROM tree_outputs)
    JOIN train_test_table USING (queue_id, date)
    WHERE split = 'test'
    GROUP BY run_id, n_estimators, queue_id, date, label
)
SELECT run_id, n_estimators, queue_id, trees, count(*) AS n,
       avg(abs(prediction - label)) AS mae, avg((prediction - label) ** 2) AS mse,
       avg(abs(prediction - label) / greatest(abs(label), 2 ** -52)) AS mape
FROM forecasts
GROUP BY ALL
