WITH marked AS (
    SELECT *, target_date + 28 > max(target_date) OVER (PARTITION BY queue_id, model_name) AS is_checked
    FROM forecast_pairs
), widths AS (
    SELECT queue_id, model_name, abs_error AS half_width
    FROM marked
    WHERE NOT is_checked
    WINDOW own AS (PARTITION BY queue_id, model_name)
    QUALIFY row_number() OVER (own ORDER BY abs_error) = (9 * (count(*) OVER own + 1) + 9) // 10
)
SELECT model_name, count(*) AS n, avg((abs_error <= half_width)::INT) AS coverage, avg(half_width) AS mean_half_width
FROM marked JOIN widths USING (queue_id, model_name)
WHERE is_checked
GROUP BY model_name
