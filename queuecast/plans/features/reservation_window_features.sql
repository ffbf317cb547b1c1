SELECT * EXCLUDE (record_id)
FROM {{window_features series=reservations_load key=market_id value=total_reservations shift=0}}
