SELECT * FROM raw_taxi_trips QUALIFY count(*) OVER (PARTITION BY unique_key) > 1
