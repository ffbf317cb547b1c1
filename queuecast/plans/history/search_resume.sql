WITH tried AS (
    SELECT search_id, trial_id, status
    FROM search_runs JOIN logged_settings USING (run_id)
    JOIN grid_points USING (max_depth, learning_rate, n_estimators, colsample_bytree, reg_lambda, reg_alpha)
)
SELECT search_id, g.trial_id, max_depth::INT AS max_depth, learning_rate::DOUBLE AS learning_rate,
       n_estimators::INT AS n_estimators, colsample_bytree::DOUBLE AS colsample_bytree,
       reg_lambda::DOUBLE AS reg_lambda, reg_alpha::DOUBLE AS reg_alpha, count(status) AS attempts,
       CASE WHEN bool_or(status = 'FINISHED') THEN 'done' WHEN count(status) > 0 THEN 'retry' ELSE 'new' END AS state
FROM (SELECT search_id, unnest(range(216)) AS trial_id FROM (SELECT DISTINCT search_id FROM search_runs))
JOIN grid_points g USING (trial_id)
LEFT JOIN tried USING (search_id, trial_id)
GROUP BY ALL
