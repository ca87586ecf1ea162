WITH starts AS (
    SELECT
        taxi_id,
        trip_date AS activity_date,
        count(*) FILTER (NOT duration_plausibility_flag) AS trusted,
        count(*) FILTER (duration_plausibility_flag) AS excluded,
        sum(trip_miles) FILTER (NOT duration_plausibility_flag) AS miles,
        max(trip_seconds) FILTER (NOT duration_plausibility_flag) AS longest
    FROM valid_trips
    WHERE taxi_id IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT
        taxi_id, activity_date, standard_flag,
        coalesce(COLUMNS('^(trusted|excluded|miles|longest|seconds|deepest|elapsed)$'), 0) AS "\1"
    FROM starts FULL JOIN active_days USING (taxi_id, activity_date)
)
SELECT
    taxi_id, taxi_label, company, activity_date,
    round(seconds / 60, 2) AS active_minutes,
    round(seconds / 3600, 4) AS active_hours,
    trusted AS trip_count,
    round(miles, 2) AS trip_miles,
    round(longest / 60, 2) AS longest_single_trip_minutes,
    deepest AS max_concurrent_trips,
    excluded AS implausible_records_excluded,
    round(elapsed / 60, 2) AS elapsed_first_to_last_minutes,
    if(
        seconds <= 43200,
        'Within single-driver capacity',
        'Exceeds single-driver legal capacity (multi-driver and/or overwork — indeterminate)'
    ) AS capacity_classification,
    standard_flag AS day_night_flag
FROM days
JOIN (SELECT DISTINCT ON (taxi_id) * FROM taxi_labels ORDER BY taxi_id, company) USING (taxi_id)
