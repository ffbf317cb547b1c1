-- The value logged last under each key of each run; null unless it is finite.
SELECT run_id, metric_key, if(isfinite(metric_value), metric_value, NULL) AS score
FROM run_metrics
QUALIFY row_number() OVER (PARTITION BY run_id, metric_key ORDER BY record_id DESC) = 1
