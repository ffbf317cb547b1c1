WITH reports AS (
    SELECT 'calls' AS source, queue_id AS series_id, record_id, date, received_at,
           market_id IS NULL OR calls IS NULL OR weekday IS NULL AS has_null,
           calls < 0 AS is_negative,
           weekday <> isodow(date) AS has_bad_code
    FROM call_reports
    UNION ALL
    SELECT 'reservations', market_id, record_id, date, received_at,
           reservations_2months_advance IS NULL OR total_reservations IS NULL
               OR summer_break IS NULL OR christmas_break IS NULL OR special_day IS NULL,
           reservations_2months_advance < 0 OR total_reservations < 0,
           summer_break NOT IN (0, 1) OR christmas_break NOT IN (0, 1) OR special_day NOT IN (0, 1)
    FROM reservation_reports
), marked AS (
    SELECT *, date IS NOT NULL AND record_id = max(record_id) OVER (PARTITION BY source, series_id, date) AS is_newest
    FROM reports
)
SELECT source, series_id, count(*) AS n_rows,
       count(*) - count(DISTINCT record_id) AS repeats,
       count(DISTINCT record_id) FILTER (date IS NULL) AS bad_dates,
       count(DISTINCT record_id) FILTER (date IS NOT NULL AND NOT is_newest) AS superseded,
       count(DISTINCT record_id) FILTER (received_at::DATE - date >= 2) AS late,
       count(DISTINCT date) AS days,
       count(DISTINCT date) FILTER (is_newest AND has_null) AS null_days,
       count(DISTINCT date) FILTER (is_newest AND is_negative) AS negative_days,
       count(DISTINCT date) FILTER (is_newest AND has_bad_code) AS bad_code_days
FROM marked
GROUP BY source, series_id
