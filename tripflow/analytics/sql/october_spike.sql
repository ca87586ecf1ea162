SELECT
    year(trip_date)::INT AS trip_year,
    count(*) FILTER (in_spike) AS spike_days,
    avg(total_trips) FILTER (in_spike) AS spike_avg_trips,
    count(*) FILTER (NOT in_spike) AS other_days,
    avg(total_trips) FILTER (NOT in_spike) AS other_avg_trips,
    100 * (spike_avg_trips / other_avg_trips - 1) AS uplift_pct
FROM (SELECT *, day(trip_date) BETWEEN 10 AND 20 AS in_spike FROM daily_forecast_features WHERE month(trip_date) = 10)
GROUP BY trip_year
