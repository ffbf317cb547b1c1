SELECT p.queue_id, model_name, count(*) AS n, avg(abs_error) AS mae, avg(abs_error ** 2) AS mse,
       avg(abs(c.calls - p.calls)) AS naive_mae, avg((c.calls - p.calls) ** 2) AS naive_mse,
       mse / nullif(naive_mse, 0) AS relative_mse
FROM forecast_pairs p JOIN calls_load c ON c.queue_id = p.queue_id AND c.date = p.target_date - 7
WHERE c.calls IS NOT NULL
GROUP BY p.queue_id, model_name
