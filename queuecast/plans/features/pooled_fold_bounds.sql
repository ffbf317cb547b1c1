WITH numbered AS (
    SELECT queue_id, date, dense_rank() OVER (ORDER BY date) - 1 AS pos
    FROM leak_free_features WHERE COLUMNS(*) IS NOT NULL
), folded AS (
    SELECT *, unnest([1, 2, 3, 4]) AS fold, (SELECT floor(0.8::DOUBLE * (max(pos) + 1))::BIGINT FROM numbered) AS length
    FROM numbered
)
SELECT fold, 0::BIGINT AS train_start, val_start - 7 AS train_end, val_start, val_start + 99 AS val_end,
       max(date) FILTER (pos <= val_start - 7) AS train_end_date,
       min(date) FILTER (pos >= val_start) AS val_start_date, max(date) AS val_end_date,
       count(*) FILTER (pos <= val_start - 7) AS train_rows, count(*) FILTER (pos >= val_start) AS val_rows,
       count(DISTINCT queue_id) FILTER (pos <= val_start - 7 OR pos >= val_start)
           - count(DISTINCT queue_id) FILTER (pos <= val_start - 7) AS new_queues
FROM (SELECT *, length - 100 * (5 - fold) AS val_start FROM folded WHERE length > 406)
WHERE pos <= val_start + 99
GROUP BY fold, val_start
