SELECT market_id,
       row_number() OVER (PARTITION BY market_id ORDER BY abs_error DESC, target_date, queue_id, model_name)::INT
           AS place,
       queue_id, model_name, target_date, calls, prediction, abs_error
FROM forecast_pairs
WHERE market_id IS NOT NULL
QUALIFY place <= 10
