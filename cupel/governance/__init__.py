"""Data governance: table and column tags, the table inventory, and related reports."""
