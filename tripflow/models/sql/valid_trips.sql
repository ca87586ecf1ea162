-- The valid winners, with local time and the reasons for doubting them.
SELECT
    * REPLACE (coalesce(company, 'Unknown') AS company),
    trip_start_timestamp AT TIME ZONE 'UTC' AT TIME ZONE 'America/Chicago' AS trip_start_datetime,
    trip_end_timestamp AT TIME ZONE 'UTC' AT TIME ZONE 'America/Chicago' AS trip_end_datetime,
    trip_start_datetime + to_seconds(trip_seconds) AS trip_end_datetime_exact,
    trip_start_datetime::DATE AS trip_date,
    coalesce(
        if(fare IS NULL, 'MISSING_FARE', NULL),
        if(fare >= 1000 AND trip_miles < 1 AND trip_seconds < 1800, 'HIGH_FARE_SHORT_TRIP', NULL),
        if(fare >= 5000 AND trip_miles < 5, 'EXTREME_FARE_SHORT_DISTANCE', NULL)
    ) AS fare_anomaly_reason,
    fare_anomaly_reason IS NOT NULL AS fare_anomaly_flag,
    (trip_seconds >= 7200 AND trip_miles / (nullif(trip_seconds, 0) / 3600) < 3) IS TRUE AS duration_plausibility_flag,
    coalesce(
        if(duration_plausibility_flag, 'IMPLAUSIBLE_SPEED', NULL),
        if(trip_seconds = 0, 'ZERO_DURATION', NULL),
        if(trip_seconds > 43200, 'LONG_TRIP', NULL)
    ) AS duration_plausibility_reason
FROM deduplicated_trips
WHERE trip_start_timestamp <= trip_end_timestamp AND trip_seconds IS NOT NULL
