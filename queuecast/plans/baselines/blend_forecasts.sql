-- Every example with the forecast of each of the six lag blends.
SELECT queue_id, date, split, label, trial_id, 7 * (trial_id // 2 + 1) AS lag_days, (trial_id % 2 + 1) / 2 AS weight,
       weight * [calls_7_day_lag, calls_14_day_lag, calls_21_day_lag][lag_days // 7] + (1 - weight) * calls_day_1
           AS prediction
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5]) AS trial_id FROM train_test_table)
