WITH ranges (range_start, range_end) AS (
    VALUES (DATE '2013-01-01', DATE '2023-12-31'), ('2022-01-01', '2022-12-31'),
        ('2023-10-01', '2023-12-31'), ('2023-10-10', '2023-10-20')
), activity AS (
    SELECT
        range_start, range_end, taxi_id, count(*) AS vehicle_days,
        sum(days_exceeding_single_driver_capacity)::BIGINT AS flagged_days,
        sum(total_active_hours) AS total_active_hours, max(max_daily_active_hours) AS max_daily_active_hours,
        avg(avg_daily_active_hours) AS avg_daily_active_hours, sum(total_trip_miles) AS total_trip_miles,
        sum(trip_count)::BIGINT AS trip_count,
        avg(total_active_hours) FILTER (days_exceeding_single_driver_capacity = 1) AS flagged_hours
    FROM ranges JOIN vehicle_utilization_report ON activity_date BETWEEN range_start AND range_end
    GROUP BY ALL
), earnings AS (
    SELECT range_start, range_end, taxi_id, sum(total_tips) AS tips
    FROM ranges JOIN tip_earners_daily ON trip_date BETWEEN range_start AND range_end
    GROUP BY ALL
)
SELECT
    * EXCLUDE (flagged_hours, tips),
    round(coalesce(tips, 0), 2) AS total_tips,
    row_number() OVER (PARTITION BY range_start, range_end ORDER BY total_tips DESC, taxi_id)::INT AS tips_rank,
    if(flagged_days > 0, row_number() OVER (
        PARTITION BY range_start, range_end
        ORDER BY flagged_days DESC, max_daily_active_hours DESC, round(flagged_hours, 6) DESC, taxi_id
    ), NULL)::INT AS capacity_rank
FROM activity LEFT JOIN earnings USING (range_start, range_end, taxi_id)
