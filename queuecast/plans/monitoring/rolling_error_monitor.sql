SELECT p.queue_id, p.model_name, p.target_date,
       count(*) FILTER (age < 28) AS recent_n, avg(e.abs_error) FILTER (age < 28) AS recent_mae,
       count(*) FILTER (age >= 28) AS earlier_n, avg(e.abs_error) FILTER (age >= 28) AS earlier_mae,
       recent_mae / nullif(earlier_mae, 0) AS ratio
FROM (SELECT *, unnest(range(56))::INT AS age FROM forecast_pairs) p
JOIN forecast_pairs e ON e.queue_id = p.queue_id AND e.model_name = p.model_name AND e.target_date = p.target_date - age
GROUP BY p.queue_id, p.model_name, p.target_date
