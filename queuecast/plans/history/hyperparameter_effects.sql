SELECT param_key, param_value, count(*) AS trials, count(DISTINCT search_id) AS searches,
       count(*) FILTER (place = 1) AS wins, avg(val_avg_mse / lowest) AS mean_ratio
FROM trial_standings JOIN (SELECT DISTINCT * FROM run_params) USING (run_id)
WHERE lowest > 0 AND param_value IS NOT NULL
  AND param_key IN ('max_depth', 'learning_rate', 'n_estimators', 'colsample_bytree', 'lambda', 'alpha')
GROUP BY param_key, param_value
