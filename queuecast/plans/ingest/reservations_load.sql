SELECT market_id, date, reservations_2months_advance, total_reservations, summer_break, christmas_break, special_day,
       record_id
FROM reservation_reports
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY market_id, date ORDER BY record_id DESC) = 1
