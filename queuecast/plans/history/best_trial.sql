SELECT search_id, run_id, queue_id, scored_trials, val_avg_mse,
       max_depth, learning_rate, n_estimators, colsample_bytree, reg_lambda, reg_alpha
FROM trial_standings LEFT JOIN logged_settings USING (run_id)
WHERE place = 1
