SELECT * FROM {{joined_features calls=calls_csv_ingest reservations=reservations_csv_ingest shift=0}}
