WITH widths AS (
    SELECT queue_id, model_name, count(*) AS n,
           if(n >= 9, list(abs_error ORDER BY abs_error)[(9 * (n + 1) + 9) // 10], NULL) AS half_width
    FROM forecast_pairs GROUP BY queue_id, model_name
)
SELECT queue_id, model_name, target_date, prediction, coalesce(n, 0) AS n, half_width,
       prediction - half_width AS lower_bound, prediction + half_width AS upper_bound
FROM usable_forecasts f LEFT JOIN widths USING (queue_id, model_name)
WHERE target_date > (SELECT max(date) FROM calls_load c WHERE c.queue_id = f.queue_id AND calls IS NOT NULL)
