WITH ages AS (
    SELECT search_id, bool_and(started_at < TIMESTAMP '2022-01-01' AND status <> 'RUNNING') AS is_old
    FROM search_runs GROUP BY ALL
), latest_refits AS (
    SELECT run_id FROM search_runs WHERE run_name = 'best_model' AND status = 'FINISHED'
    QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY started_at DESC, run_id DESC) = 1
), keepers AS (
    SELECT run_id FROM best_trial UNION SELECT run_id FROM latest_refits
), fates AS (
    SELECT search_id, is_old,
           (NOT is_old OR run_id IN (SELECT run_id FROM keepers))::INT AS kept,
           n_params, n_metrics, (SELECT count(*) FROM model_trees t WHERE t.run_id = r.run_id) AS n_trees
    FROM run_log r JOIN ages USING (search_id)
)
SELECT search_id, is_old,
       sum(kept)::BIGINT AS runs_kept, sum(kept * n_params)::BIGINT AS params_kept,
       sum(kept * n_metrics)::BIGINT AS metrics_kept, sum(kept * n_trees)::BIGINT AS trees_kept,
       sum(1 - kept)::BIGINT AS runs_deleted, sum((1 - kept) * n_params)::BIGINT AS params_deleted,
       sum((1 - kept) * n_metrics)::BIGINT AS metrics_deleted, sum((1 - kept) * n_trees)::BIGINT AS trees_deleted
FROM fates GROUP BY ALL
