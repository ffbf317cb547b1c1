WITH RECURSIVE matched AS (
    SELECT search_id, trial_id, min(val_avg_mse) / min(min(val_avg_mse)) OVER (PARTITION BY search_id) AS ratio
    FROM cv_average JOIN logged_settings USING (run_id)
    JOIN grid_points USING (max_depth, learning_rate, n_estimators, colsample_bytree, reg_lambda, reg_alpha)
    WHERE val_avg_mse > 0
    GROUP BY search_id, trial_id
), ratios AS (
    SELECT search_id, trial_id, least(coalesce(ratio, 2), 2) AS ratio
    FROM (SELECT search_id, unnest(range(216))::INT AS trial_id FROM (SELECT DISTINCT search_id FROM matched))
    LEFT JOIN matched USING (search_id, trial_id)
), lists AS (
    SELECT []::INT[] AS listed, NULL::DOUBLE AS loss
    UNION ALL
    (SELECT list_append(listed, trial_id), loss
     FROM (SELECT listed, trial_id, avg(best) AS loss
           FROM (SELECT listed, trial_id,
                        least(ratio, min(ratio) FILTER (list_contains(listed, trial_id)) OVER (PARTITION BY search_id))
                            AS best
                 FROM lists JOIN ratios ON len(listed) < 5)
           WHERE NOT list_contains(listed, trial_id)
           GROUP BY listed, trial_id)
     QUALIFY loss <= min(loss) OVER () + 1e-9
     ORDER BY trial_id LIMIT 1)
)
SELECT len(listed)::INT AS place, listed[-1] AS trial_id, loss FROM lists WHERE len(listed) > 0
