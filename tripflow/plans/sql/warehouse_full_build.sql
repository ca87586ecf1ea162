SELECT 'raw_taxi_trips' AS table_name, 'bronze' AS layer, count(*) AS row_count FROM raw_taxi_trips
UNION ALL SELECT 'raw_weather', 'bronze', count(*) FROM raw_weather
UNION ALL SELECT 'raw_holidays', 'bronze', count(*) FROM raw_holidays
UNION ALL SELECT 'silver_trips', 'silver', count(*) FROM silver_trips
UNION ALL SELECT 'silver_weather', 'silver', count(*) FROM silver_weather
UNION ALL SELECT 'silver_holidays', 'silver', count(*) FROM silver_holidays
UNION ALL SELECT 'dim_weather', 'gold', count(*) FROM silver_weather
UNION ALL SELECT 'dim_holiday', 'gold', count(*) FROM silver_holidays
UNION ALL SELECT 'dim_community_area', 'gold', count(*) FROM community_areas
UNION ALL SELECT 'fact_taxi_trip', 'gold', count(*) FROM fact_taxi_trip
UNION ALL SELECT 'fact_daily_demand', 'gold', count(*) FROM fact_daily_demand
UNION ALL SELECT 'pickup_geospatial', 'gold', count(*) FROM pickup_geospatial
UNION ALL SELECT 'vehicle_activity_day', 'gold', count(*) FROM vehicle_activity_day
UNION ALL SELECT 'daily_operations_kpis', 'report', count(*) FROM daily_operations_kpis
UNION ALL SELECT 'company_daily_performance', 'report', count(*) FROM company_daily_performance
UNION ALL SELECT 'tip_earners_daily', 'report', count(*) FROM tip_earners_daily
UNION ALL SELECT 'executive_trip_table', 'report', count(*) FROM executive_trip_table
UNION ALL SELECT 'holiday_weather_impact', 'report', count(*) FROM holiday_weather_impact
UNION ALL SELECT 'vehicle_utilization_report', 'report', count(*) FROM vehicle_utilization_report
UNION ALL SELECT 'daily_forecast_features', 'report', count(*) FROM daily_forecast_features
UNION ALL SELECT 'forecast_dashboard', 'report', count(*) FROM forecast_dashboard
