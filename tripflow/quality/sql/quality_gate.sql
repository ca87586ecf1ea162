-- The key checks and the vehicle-day check cannot fail on tables that are built right.
WITH checks (checked_table, check_name) AS (
    SELECT 'silver_trips', unnest([
        'trip_key_unique', 'trip_key_present', 'trip_miles_nonnegative', 'trip_seconds_nonnegative',
        'trip_total_nonnegative', 'trip_timestamps_valid'
    ])
    UNION ALL SELECT 'silver_weather', unnest([
        'weather_date_unique', 'weather_date_present', 'precipitation_nonnegative', 'snowfall_nonnegative',
        'temperatures_present'
    ])
    UNION ALL SELECT 'silver_holidays', unnest(['holiday_unique', 'holiday_date_present'])
    UNION ALL SELECT 'vehicle_activity_day', 'vehicle_day_valid'
), found (check_name, weight) AS (
    SELECT check_name, 1 FROM trip_check_violations
    UNION ALL SELECT check_name, if(check_name LIKE '%unique', 1, row_count) FROM calendar_check_violations
)
SELECT *, violations = 0 AS passed, sum(violations) OVER () = 0 AS gold_released
FROM (
    SELECT check_name, checked_table, coalesce(sum(weight), 0)::BIGINT AS violations
    FROM checks LEFT JOIN found USING (check_name)
    GROUP BY ALL
)
