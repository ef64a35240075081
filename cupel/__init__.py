"""Cupel: a retail bronze, silver and gold warehouse that runs on Apache Spark."""
