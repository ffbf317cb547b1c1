WITH bounds AS (
    SELECT run_id, param_key[6] AS fold, param_key[8:] AS bound, try_cast(param_value AS INT) AS pos
    FROM run_params
    WHERE regexp_full_match(param_key, 'fold_[1-4]_(train|val)_(start|end)')
      AND regexp_full_match(param_value, '[0-9]{1,9}')
), sound AS (
    SELECT run_id FROM bounds GROUP BY run_id, fold
    HAVING max(pos) FILTER (bound = 'train_start') <= max(pos) FILTER (bound = 'train_end')
       AND max(pos) FILTER (bound = 'train_end') < max(pos) FILTER (bound = 'val_start')
       AND max(pos) FILTER (bound = 'val_start') <= max(pos) FILTER (bound = 'val_end')
), findings AS (
    SELECT run_id, 'orphan' AS problem, count(*) AS n
    FROM (SELECT DISTINCT run_id, param_key FROM run_params UNION ALL SELECT run_id, metric_key FROM latest_metrics)
    ANTI JOIN search_runs USING (run_id)
    GROUP BY run_id
    UNION ALL
    SELECT run_id, 'missing_setting', 6 - (
        SELECT count(DISTINCT param_key) FROM run_params p
        WHERE p.run_id = t.run_id AND param_value IS NOT NULL
          AND param_key IN ('max_depth', 'learning_rate', 'n_estimators', 'colsample_bytree', 'lambda', 'alpha'))
    FROM cv_average t
    UNION ALL
    SELECT run_id, 'bad_metric', 12 - (
        SELECT count(score) FROM latest_metrics m
        WHERE m.run_id = t.run_id AND regexp_full_match(metric_key, 'val_(mae|mse|mape)_fold_[1-4]'))
    FROM cv_average t
    UNION ALL
    SELECT run_id, 'bad_fold', 4 - (SELECT count(*) FROM sound s WHERE s.run_id = t.run_id) FROM cv_average t
)
SELECT * FROM findings WHERE n > 0
