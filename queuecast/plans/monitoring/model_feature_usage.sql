SELECT experiment, feature, count(*) AS splits, count(*) FILTER (node = 1) AS root_splits,
       count(DISTINCT tree_id) AS trees, count(DISTINCT run_id) AS models,
       count(*) / sum(count(*)) OVER (PARTITION BY experiment) AS share
FROM (SELECT run_id, tree_id, generate_subscripts(nodes, 1) AS node, unnest(nodes, recursive := true) FROM model_trees)
JOIN search_runs USING (run_id)
WHERE feature IS NOT NULL
GROUP BY experiment, feature
