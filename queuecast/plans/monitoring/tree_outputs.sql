-- What each saved tree gives for each feature row of its run's queue, found by walking it node by node.
WITH RECURSIVE cells AS (
    UNPIVOT (SELECT queue_id, date,
                    COLUMNS(* EXCLUDE (queue_id, market_id, date, calls_day_14, total_reservations))::DOUBLE
             FROM feature_table WHERE queue_id IN (SELECT queue_id FROM search_runs))
    ON COLUMNS(* EXCLUDE (queue_id, date)) INTO NAME feature VALUE amount
), tree_nodes AS (
    SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true) FROM model_trees
), walk AS (
    SELECT run_id, tree_id, tree_no, queue_id, date, 0::BIGINT AS node
    FROM model_trees JOIN search_runs USING (run_id) JOIN feature_table USING (queue_id)
    UNION ALL
    SELECT run_id, tree_id, tree_no, queue_id, date, 2 * node + if(amount < threshold AND NOT isnan(threshold), 1, 2)
    FROM walk JOIN tree_nodes USING (tree_id, node) LEFT JOIN cells USING (queue_id, date, feature)
    WHERE feature IS NOT NULL
)
SELECT run_id, tree_no, queue_id, date, if(isfinite(leaf), leaf, 0) AS output
FROM walk LEFT JOIN tree_nodes USING (tree_id, node)
WHERE feature IS NULL
