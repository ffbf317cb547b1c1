-- Template: the feature table of the series $calls and $reservations.
WITH call_rows AS (
    SELECT queue_id, market_id, date, calls, row_number() OVER by_date AS row_no,
           lag(calls, 13) OVER by_date AS calls_day_1, lag(calls, 12) OVER by_date AS calls_day_2,
           lag(calls, 11) OVER by_date AS calls_day_3, lag(calls, 10) OVER by_date AS calls_day_4,
           lag(calls, 9) OVER by_date AS calls_day_5, lag(calls, 8) OVER by_date AS calls_day_6,
           lag(calls, 7) OVER by_date AS calls_day_7, calls AS calls_day_14, weekday,
           quarter(date)::INT AS quarter, month(date)::INT AS month, year(date)::INT AS year,
           weekofyear(date)::INT AS weekofyear
    FROM $calls
    WINDOW by_date AS (PARTITION BY queue_id ORDER BY date)
), reservation_rows AS (
    SELECT market_id, date, reservations_2months_advance, total_reservations, summer_break, christmas_break, special_day
    FROM $reservations
)
SELECT c.* EXCLUDE (calls, row_no), r.* EXCLUDE (market_id, date), coalesce(weekday >= 6, false)::INT AS is_weekend
FROM {{window_features series=call_rows key=queue_id value=calls shift=$shift}} c
JOIN {{window_features series=reservation_rows key=market_id value=total_reservations shift=$shift}} r
  ON r.market_id = c.market_id AND r.date = c.date
WHERE row_no > 13
