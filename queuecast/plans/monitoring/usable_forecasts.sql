-- The forecast issued last for each queue, model and day, if it is finite.
SELECT queue_id, model_name, target_date, prediction
FROM issued_forecasts
QUALIFY row_number() OVER (PARTITION BY queue_id, model_name, target_date ORDER BY record_id DESC) = 1
    AND isfinite(prediction)
