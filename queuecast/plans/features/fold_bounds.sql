SELECT queue_id, fold,
       min(pos) FILTER (role = 'train') AS train_start,
       max(pos) FILTER (role = 'train') AS train_end,
       min(pos) FILTER (role = 'val') AS val_start,
       max(pos) FILTER (role = 'val') AS val_end,
       min(date) FILTER (role = 'train') AS train_start_date,
       max(date) FILTER (role = 'train') AS train_end_date,
       min(date) FILTER (role = 'val') AS val_start_date,
       max(date) FILTER (role = 'val') AS val_end_date
FROM expanding_folds
GROUP BY queue_id, fold
