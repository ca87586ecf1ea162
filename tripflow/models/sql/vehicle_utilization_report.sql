SELECT
    activity_date, taxi_id, taxi_label, company,
    (active_minutes > 720)::INT AS days_exceeding_single_driver_capacity,
    active_hours AS total_active_hours, active_hours AS max_daily_active_hours, active_hours AS avg_daily_active_hours,
    trip_miles AS total_trip_miles, trip_count, longest_single_trip_minutes, max_concurrent_trips,
    implausible_records_excluded, capacity_classification, day_night_flag
FROM vehicle_activity_day
