SELECT model_name,
       CASE WHEN special_day = 1 THEN 'special_day' WHEN christmas_break = 1 THEN 'christmas_break'
            WHEN summer_break = 1 THEN 'summer_break' WHEN weekday >= 6 THEN 'weekend' ELSE 'workday' END AS day_type,
       count(*) AS n, avg(abs(prediction - calls)) AS mae, avg((prediction - calls) ** 2) AS mse,
       avg(abs(prediction - calls) / greatest(abs(calls), 2 ** -52)) AS mape,
       sum(abs_error) / nullif(sum(abs(calls)), 0) AS wape
FROM forecast_pairs p LEFT JOIN reservations_load r ON r.market_id = p.market_id AND r.date = p.target_date
GROUP BY model_name, day_type
