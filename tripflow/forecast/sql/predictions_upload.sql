SELECT * REPLACE (try_cast(regexp_extract(trip_date, '^\d{4}-\d\d-\d\d') AS DATE) AS trip_date)
FROM prediction_runs
