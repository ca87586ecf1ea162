WITH trips AS (
    SELECT
        fare, trip_total, trip_miles, trip_seconds,
        fare / nullif(trip_miles, 0) AS per_mile,
        fare / (nullif(trip_seconds, 0) / 60) AS per_minute,
        fare >= 1000 AND trip_miles < 1 AND trip_seconds < 1800 AS is_high,
        fare >= 5000 AND trip_miles < 5 AS is_extreme
    FROM raw_taxi_trips
), counted AS (
    SELECT
        count(*) AS total_rows,
        count(*) - count(COLUMNS('^(fare|trip_.*)$')) AS "null_\1",
        min(fare) AS min_fare, max(fare) AS max_fare,
        min(trip_total) AS min_trip_total, max(trip_total) AS max_trip_total,
        min(trip_miles) AS min_trip_miles, max(trip_miles) AS max_trip_miles,
        min(trip_seconds) AS min_trip_seconds, max(trip_seconds) AS max_trip_seconds,
        count(if(COLUMNS('^(fare|trip_.*)$') < 0, 1, NULL)) AS "negative_\1",
        count(*) FILTER (trip_miles = 0) AS zero_mile_trips,
        count(*) FILTER (trip_seconds = 0) AS zero_second_trips,
        max(COLUMNS('^(per_.*)$')) AS "max_fare_\1",
        count(*) FILTER (fare >= 100) AS fare_ge_100,
        count(*) FILTER (fare >= 500) AS fare_ge_500,
        count(*) FILTER (fare >= 1000) AS fare_ge_1000,
        count(*) FILTER (fare >= 2000) AS fare_ge_2000,
        count(*) FILTER (fare >= 5000) AS fare_ge_5000,
        count(*) FILTER (fare >= 9000) AS fare_ge_9000,
        count(*) FILTER (trip_total >= 100) AS total_ge_100,
        count(*) FILTER (trip_total >= 500) AS total_ge_500,
        count(*) FILTER (trip_total >= 1000) AS total_ge_1000,
        count(*) FILTER (trip_total >= 5000) AS total_ge_5000,
        count(*) FILTER (trip_total >= 9000) AS total_ge_9000,
        count(*) FILTER (is_high) AS high_fare_short_trip,
        count(*) FILTER (is_extreme) AS extreme_fare_short_distance,
        count(*) FILTER (trip_miles > 0 AND per_mile > 1000) AS extreme_fare_per_mile,
        count(*) FILTER (trip_seconds > 0 AND per_minute > 100) AS extreme_fare_per_minute,
        sum(fare) AS total_fare,
        coalesce(sum(fare) FILTER (fare >= 1000), 0) AS fare_from_ge_1000,
        coalesce(sum(fare) FILTER (fare >= 5000), 0) AS fare_from_ge_5000,
        coalesce(sum(fare) FILTER (fare >= 9000), 0) AS fare_from_ge_9000,
        count(*) FILTER (fare IS NULL OR is_high OR is_extreme) AS unique_candidate_anomalies
    FROM trips
)
SELECT
    *,
    100 * COLUMNS('^(fare_from_.*)$') / nullif(total_fare, 0) AS "pct_\1",
    100 * unique_candidate_anomalies / nullif(total_rows, 0) AS pct_candidate_anomalies
FROM counted
