"""PySpark jobs for a taxi-trip data warehouse, analytics and forecasting."""

__version__ = "0.1.0"
