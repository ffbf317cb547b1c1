WITH holdouts AS (
    SELECT run_id, max(score) FILTER (metric_key = 'test_mae') AS test_mae,
           max(score) FILTER (metric_key = 'test_mse') AS test_mse,
           max(score) FILTER (metric_key = 'test_mape') AS test_mape
    FROM latest_metrics GROUP BY run_id
)
SELECT run_id, r.search_id, experiment, run_name, status,
       max_depth, learning_rate, n_estimators, colsample_bytree, reg_lambda, reg_alpha,
       val_avg_mae, a.val_avg_mse, val_avg_mape, test_mae, test_mse, test_mape, place
FROM search_runs r
LEFT JOIN logged_settings USING (run_id)
LEFT JOIN cv_average a USING (run_id)
LEFT JOIN holdouts USING (run_id)
LEFT JOIN trial_standings USING (run_id)
