WITH means AS (
    SELECT run_id, split_part(metric_key, '_', 2) AS metric, count(score) AS folds,
           if(folds = 4, list_sum(list(score ORDER BY metric_key)) / 4, NULL) AS mean
    FROM latest_metrics
    WHERE regexp_full_match(metric_key, 'val_(mae|mse|mape)_fold_[1-4]')
    GROUP BY run_id, metric
)
SELECT run_id, search_id, coalesce(max(folds) FILTER (metric = 'mse'), 0)::INT AS mse_folds,
       max(mean) FILTER (metric = 'mae') AS val_avg_mae, max(mean) FILTER (metric = 'mse') AS val_avg_mse,
       max(mean) FILTER (metric = 'mape') AS val_avg_mape
FROM search_runs LEFT JOIN means USING (run_id)
WHERE status = 'FINISHED' AND run_name IS DISTINCT FROM 'best_model'
GROUP BY run_id, search_id
