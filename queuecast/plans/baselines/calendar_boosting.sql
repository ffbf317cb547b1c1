WITH RECURSIVE steps AS (
    SELECT queue_id, date, label, split = 'train' AS trains, [weekday, month, special_day] AS groupings, 0 AS step,
           avg(label) FILTER (split = 'train') OVER (PARTITION BY queue_id) AS prediction
    FROM train_test_table
    QUALIFY prediction IS NOT NULL
    UNION ALL
    SELECT queue_id, date, label, trains, groupings, step + 1,
           prediction + 0.05::DOUBLE * sign(total) * greatest(abs(total) - 75, 0) / (n + 100)
    FROM (SELECT *, sum(if(trains, label - prediction, 0)) OVER leaf AS total, count(*) FILTER (trains) OVER leaf AS n
          FROM steps WHERE step < 100
          WINDOW leaf AS (PARTITION BY queue_id, groupings[step % 3 + 1]))
)
SELECT queue_id, date, label, prediction FROM steps WHERE step = 100 AND NOT trains
