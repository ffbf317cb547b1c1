WITH days AS (SELECT queue_id, date, calls FROM calls_load)
SELECT * FROM {{window_features series=days key=queue_id value=calls shift=0}}
