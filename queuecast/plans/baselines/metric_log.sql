WITH errors AS (
    SELECT queue_id, 'trial_' || trial_id AS run_name, fold, unnest(['mae', 'mse', 'mape']) AS metric,
           unnest([mae, mse, mape]) AS metric_value
    FROM baseline_backtest
)
SELECT queue_id, run_name, 'val_' || metric || '_fold_' || fold AS metric_key, metric_value FROM errors
UNION ALL
SELECT queue_id, run_name, 'val_avg_' || metric, avg(metric_value) FROM errors GROUP BY queue_id, run_name, metric
UNION ALL
SELECT queue_id, 'best_model', unnest(['test_mae', 'test_mse', 'test_mape']), unnest([test_mae, test_mse, test_mape])
FROM baseline_experiment
