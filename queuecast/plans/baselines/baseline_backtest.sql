SELECT queue_id, trial_id, fold, lag_days, weight,
       avg(abs(prediction - label)) AS mae, avg((prediction - label) ** 2) AS mse,
       avg(abs(prediction - label) / greatest(abs(label), 2 ** -52)) AS mape
FROM blend_forecasts JOIN expanding_folds USING (queue_id, date, label)
WHERE role = 'val'
GROUP BY ALL
