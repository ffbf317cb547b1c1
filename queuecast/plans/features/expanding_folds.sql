WITH training AS (
    SELECT *, count(*) OVER (PARTITION BY queue_id) AS n FROM train_test_table WHERE split = 'train'
)
SELECT queue_id, fold, date, pos, if(pos < n - 100 * (5 - fold), 'train', 'val') AS role, label
FROM (SELECT *, unnest([1, 2, 3, 4]) AS fold FROM training WHERE n > 400)
WHERE pos < n - 100 * (4 - fold)
