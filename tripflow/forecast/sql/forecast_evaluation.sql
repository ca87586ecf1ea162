SELECT
    run_id,
    count(miss) AS scored_rows,
    count(*) - count(miss) AS skipped_rows,
    count(miss) FILTER (total_trips = 0) AS zero_actual_rows,
    avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse,
    100 * avg(abs(miss / nullif(total_trips, 0))) AS mape_pct,
    1 - sum(miss * miss) / nullif(regr_syy(total_trips, miss), 0) AS r2
FROM (SELECT *, total_trips - predicted_total_trips AS miss FROM prediction_runs)
GROUP BY run_id
