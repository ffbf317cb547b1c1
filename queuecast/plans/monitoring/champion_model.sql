WITH common AS (
    SELECT * FROM forecast_pairs
    QUALIFY count(*) OVER (PARTITION BY queue_id, target_date) = count(DISTINCT model_name) OVER (PARTITION BY queue_id)
), scores AS (
    SELECT queue_id, model_name, count(*) AS common_days, list_avg(list_sort(list(abs_error ** 2))) AS mse
    FROM common GROUP BY queue_id, model_name
)
SELECT queue_id, count(*) OVER (PARTITION BY queue_id) AS models, common_days, model_name, mse,
       lead(model_name) OVER standings AS runner_up, lead(mse) OVER standings AS runner_up_mse
FROM scores
WINDOW standings AS (PARTITION BY queue_id ORDER BY mse, model_name)
QUALIFY row_number() OVER standings = 1
