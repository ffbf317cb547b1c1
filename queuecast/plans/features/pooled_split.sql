SELECT queue_id, date, dense_rank() OVER (ORDER BY date) - 1 AS date_pos,
       if(date_pos < (SELECT floor(0.8::DOUBLE * count(DISTINCT date)) FROM train_test_table), 'train', 'test')
           AS split,
       label
FROM train_test_table
