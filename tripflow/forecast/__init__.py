"""Daily demand forecasting with Spark ML, and forecast evaluation."""
