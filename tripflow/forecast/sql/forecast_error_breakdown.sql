SELECT
    run_id,
    date_trunc('month', trip_date)::DATE AS month_start,
    if(holiday_date IS NOT NULL, 'Holiday', if(isodow(trip_date) >= 6, 'Weekend', 'Weekday')) AS day_class,
    count(*) AS scored_rows,
    avg(abs(excess)) AS mae,
    max(abs(excess)) AS max_abs_error,
    count(*) FILTER (excess > 0) AS over_predicted_rows
FROM (SELECT *, predicted_total_trips - total_trips AS excess FROM predictions_upload)
LEFT JOIN (SELECT DISTINCT holiday_date FROM silver_holidays) ON holiday_date = trip_date
WHERE excess IS NOT NULL AND trip_date IS NOT NULL
GROUP BY ALL
