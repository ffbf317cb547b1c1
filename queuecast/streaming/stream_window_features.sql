SELECT * FROM calls_window_features QUALIFY date = max(date) OVER (PARTITION BY queue_id)
