SELECT market_id, model_name, sum(pairs)::BIGINT AS pairs, count(*) AS days,
       avg(abs(prediction - calls)) AS mae, avg((prediction - calls) ** 2) AS mse,
       avg(abs(prediction - calls) / greatest(abs(calls), 2 ** -52)) AS mape
FROM (SELECT market_id, model_name, count(*) AS pairs, sum(prediction) AS prediction, sum(calls)::DOUBLE AS calls
      FROM forecast_pairs WHERE market_id IS NOT NULL GROUP BY market_id, model_name, target_date)
GROUP BY market_id, model_name
