-- Forecasts beside the calls that came.
SELECT f.*, market_id, calls, weekday, abs(prediction - calls) AS abs_error
FROM usable_forecasts f JOIN calls_load c ON c.queue_id = f.queue_id AND c.date = f.target_date
WHERE calls IS NOT NULL
