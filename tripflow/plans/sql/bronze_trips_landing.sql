SELECT * FROM raw_taxi_trips
