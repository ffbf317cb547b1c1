SELECT run_id, search_id, row_number() OVER so_far::INT AS step, val_avg_mse, min(val_avg_mse) OVER so_far AS best_mse,
       arg_min(run_id, place) OVER so_far AS best_run_id, place = min(place) OVER so_far AS improved
FROM trial_standings
WINDOW so_far AS (PARTITION BY search_id ORDER BY started_at, run_id)
