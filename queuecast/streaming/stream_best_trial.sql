SELECT search_id, place, run_id, val_avg_mse FROM trial_standings WHERE place <= 3
