SELECT
    trip_start_timestamp::DATE AS start_date,
    count(*) AS row_count,
    count(*) - count(trip_end_timestamp) AS missing_end,
    count(*) - count(trip_seconds) AS missing_seconds,
    count(*) - count(company) AS missing_company,
    count(*) FILTER (trip_end_timestamp < trip_start_timestamp) AS end_before_start,
    count(*) FILTER (trip_miles < 0 OR trip_seconds < 0 OR trip_total < 0) AS negative_values,
    count(*) FILTER (
        fare IS NULL OR (fare >= 1000 AND trip_miles < 1 AND trip_seconds < 1800) OR (fare >= 5000 AND trip_miles < 5)
    ) AS fare_anomaly_rows,
    count(*) FILTER (trip_seconds >= 7200 AND trip_miles / (nullif(trip_seconds, 0) / 3600) < 3) AS implausible_rows
FROM raw_taxi_trips
GROUP BY ALL
