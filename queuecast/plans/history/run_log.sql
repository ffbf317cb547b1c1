SELECT run_id, experiment, search_id, queue_id, run_name, status,
       (SELECT count(DISTINCT param_key) FROM run_params p WHERE p.run_id = r.run_id) AS n_params,
       (SELECT count(DISTINCT metric_key) FROM run_metrics m WHERE m.run_id = r.run_id) AS n_metrics,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS seconds
FROM search_runs r
