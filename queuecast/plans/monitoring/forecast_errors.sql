SELECT queue_id, model_name, count(*) AS n,
       avg(abs(prediction - calls)) AS mae, avg((prediction - calls) ** 2) AS mse,
       avg(abs(prediction - calls) / greatest(abs(calls), 2 ** -52)) AS mape
FROM forecast_pairs
GROUP BY queue_id, model_name
