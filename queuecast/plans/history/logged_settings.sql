-- The six settings of each run, as text.
SELECT run_id,
       max(param_value) FILTER (param_key = 'max_depth') AS max_depth,
       max(param_value) FILTER (param_key = 'learning_rate') AS learning_rate,
       max(param_value) FILTER (param_key = 'n_estimators') AS n_estimators,
       max(param_value) FILTER (param_key = 'colsample_bytree') AS colsample_bytree,
       max(param_value) FILTER (param_key = 'lambda') AS reg_lambda,
       max(param_value) FILTER (param_key = 'alpha') AS reg_alpha
FROM run_params
GROUP BY run_id
