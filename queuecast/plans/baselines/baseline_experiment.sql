WITH winners AS (
    SELECT queue_id, trial_id, lag_days, weight, avg(mae) AS val_avg_mae, avg(mse ORDER BY fold) AS val_avg_mse,
           avg(mape) AS val_avg_mape
    FROM baseline_backtest
    GROUP BY queue_id, trial_id, lag_days, weight
    QUALIFY row_number() OVER (PARTITION BY queue_id ORDER BY round(val_avg_mse, 6), trial_id) = 1
)
SELECT winners.*, count(*) AS test_rows,
       avg(abs(prediction - label)) AS test_mae, avg((prediction - label) ** 2) AS test_mse,
       avg(abs(prediction - label) / greatest(abs(label), 2 ** -52)) AS test_mape
FROM winners JOIN blend_forecasts USING (queue_id, trial_id)
WHERE split = 'test'
GROUP BY ALL
