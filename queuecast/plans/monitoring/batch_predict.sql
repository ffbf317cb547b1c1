SELECT run_id, date, queue_id, calls_day_14 AS label, sum(output) AS prediction
FROM tree_outputs JOIN feature_table USING (queue_id, date)
GROUP BY ALL
