"""Batch job orchestration: step ordering and output tables."""
