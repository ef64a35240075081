"""Dashboard reports: functions that summarize model or log DataFrames into small DataFrames."""
