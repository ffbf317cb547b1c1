-- One row per example and feature.
UNPIVOT (SELECT queue_id, date, split, label, COLUMNS(* EXCLUDE (queue_id, date, pos, split, label))::DOUBLE
         FROM train_test_table)
ON COLUMNS(* EXCLUDE (queue_id, date, split, label)) INTO NAME feature VALUE amount
