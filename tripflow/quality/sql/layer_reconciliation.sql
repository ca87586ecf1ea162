WITH fates (started, amount, fate) AS (
    SELECT trip_start_timestamp, trip_total, if(reject_reason = 'DUPLICATE_KEY', 'duplicate', 'invalid')
    FROM rejected_trips
    UNION ALL
    SELECT
        trip_start_timestamp, trip_total,
        if(fare_anomaly_flag, 'fare', if(duration_plausibility_flag, 'slow', 'trusted'))
    FROM valid_trips
)
SELECT
    date_trunc('month', started AT TIME ZONE 'UTC' AT TIME ZONE 'America/Chicago')::DATE AS month_start,
    count(*) AS raw_rows,
    count(*) FILTER (fate = 'duplicate') AS duplicate_rows,
    count(*) FILTER (fate = 'invalid') AS invalid_rows,
    count(*) FILTER (fate = 'fare') AS fare_anomaly_rows,
    count(*) FILTER (fate = 'slow') AS implausible_rows,
    count(*) FILTER (fate = 'trusted') AS trusted_rows,
    coalesce(sum(amount), 0) AS raw_revenue,
    coalesce(sum(amount) FILTER (fate = 'trusted'), 0) AS trusted_revenue
FROM fates
GROUP BY ALL
