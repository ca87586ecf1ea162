SELECT unique_key, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_total, reject_reason
FROM (
    SELECT *, 'DUPLICATE_KEY' AS reject_reason
    FROM (SELECT * FROM raw_taxi_trips EXCEPT ALL SELECT * FROM deduplicated_trips)
    UNION ALL
    SELECT
        *,
        CASE
            WHEN trip_start_timestamp IS NULL THEN 'MISSING_START'
            WHEN trip_end_timestamp IS NULL THEN 'MISSING_END'
            WHEN trip_end_timestamp < trip_start_timestamp THEN 'END_BEFORE_START'
            ELSE 'MISSING_SECONDS'
        END
    FROM deduplicated_trips ANTI JOIN valid_trips USING (unique_key)
)
