SELECT COLUMNS('_trip_seconds$'), COLUMNS('_trip_miles$'), COLUMNS('_fare$'), COLUMNS('_tips$'), COLUMNS('_trip_total$')
FROM (
    SELECT min(COLUMNS('(.*)')) AS "min_\1", max(COLUMNS('(.*)')) AS "max_\1", avg(COLUMNS('(.*)')) AS "avg_\1"
    FROM (SELECT trip_seconds, trip_miles, fare, tips, trip_total FROM raw_taxi_trips)
)
