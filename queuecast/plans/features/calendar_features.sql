SELECT queue_id, date, weekday, quarter(date)::INT AS quarter, month(date)::INT AS month, year(date)::INT AS year,
       weekofyear(date)::INT AS weekofyear, coalesce(weekday >= 6, false)::INT AS is_weekend
FROM calls_load
