"""Data quality: gates, monitored metrics, expectations, column tests and profiles."""
