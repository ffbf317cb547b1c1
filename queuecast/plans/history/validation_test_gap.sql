WITH refits AS (
    SELECT search_id, run_id AS refit_run_id FROM search_runs
    WHERE status = 'FINISHED' AND run_name = 'best_model'
    QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT search_id, t.run_id AS trial_run_id, val_avg_mse,
       (SELECT max(score) FROM latest_metrics f
        WHERE f.run_id = t.run_id AND regexp_full_match(f.metric_key, 'val_mse_fold_[1-4]')) AS worst_fold_mse,
       refit_run_id, m.score AS test_mse, m.score / nullif(val_avg_mse, 0) AS ratio
FROM trial_standings t
LEFT JOIN refits USING (search_id)
LEFT JOIN latest_metrics m ON m.run_id = refit_run_id AND m.metric_key = 'test_mse'
WHERE place = 1
