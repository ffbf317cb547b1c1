-- The scored trials with their place in their search.
SELECT run_id, search_id, queue_id, started_at, val_avg_mse,
       row_number() OVER (PARTITION BY search_id ORDER BY val_avg_mse, started_at, run_id)::INT AS place,
       count(*) OVER (PARTITION BY search_id) AS scored_trials, min(val_avg_mse) OVER (PARTITION BY search_id) AS lowest
FROM cv_average JOIN search_runs USING (run_id, search_id)
WHERE val_avg_mse IS NOT NULL
