SELECT queue_id, date, market_id, calls,
       reservations_2months_advance, total_reservations, summer_break, christmas_break, special_day
FROM calls_load JOIN reservations_load USING (market_id, date)
